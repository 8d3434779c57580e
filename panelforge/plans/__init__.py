"""End-to-end jobs: feed cleaning, the player dimension, the panel, forecasts and lineups."""
