"""Domain constants of the basketball preset: column lists, code maps, weights and lineup rules.

The library works on any entity-by-period table; these values bind it to the player-by-season
feeds (entity = Player, period = Year, group = team, class = front/back court, cost = salary).
"""

from __future__ import annotations

# The 16 per-game statistic columns, in period-column order.
STAT_COLUMNS = [
    "MP", "FG", "FGA", "FG3", "FG3A", "FG2", "FG2A", "FT", "FTA",
    "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
]

# The 22 standard period columns, in order.
PERIOD_COLUMNS = ["Year", "Player", "Pos", "Age", "Tm", "G"] + STAT_COLUMNS

# Long-header feed names and their standard short names, in period-column order.
LONG_HEADER_NAMES = {
    "Team": "Tm",
    "Games": "G",
    "Minutes_Played": "MP",
    "Fields_Goal": "FG",
    "Fields_Goal_Attempted": "FGA",
    "Three_points_Field_Goal": "FG3",
    "Three_points_Field_Goal_Attempted": "FG3A",
    "Two_points_Field_Goal": "FG2",
    "Two_points_Field_Goal_Attempted": "FG2A",
    "Free_Throws": "FT",
    "Free_Throws_Attempted": "FTA",
    "Total_Rebounds": "TRB",
    "Assists": "AST",
    "Steals": "STL",
    "Blocks": "BLK",
    "Turnovers": "TOV",
    "Personal_Fouls": "PF",
    "Points": "PTS",
}

# Season-totals columns truncated to whole numbers before per-game division.
TRUNCATED_COLUMNS = ["Year", "Pos", "Age", "G", "MP", "FG", "FGA", "FG3", "FG3A", "FG2", "FG2A"]

# Raw position strings by court class (exact match; anything else has no class).
BACKCOURT_POSITIONS = ["G", "PG", "SG", "G-F", "F-G", "SG-SF", "SG-PG", "PG-SG", "PG-SF", "SG-PF"]
FRONTCOURT_POSITIONS = [
    "C", "PF", "SF", "F", "F-C", "C-F", "PF-C", "C-PF", "SF-PF", "PF-SF", "SF-SG", "SF-PG", "C-SF", "SF-C",
]
FRONTCOURT = 1
BACKCOURT = 2

# Three-letter month names; a month's number stands for feet in a mangled height text.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A height text the repair understands: 1-2 ASCII digits, a hyphen, three ASCII letters.
HEIGHT_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}\z"

# Player dimension columns, in order.
DIMENSION_ATTRIBUTES = [
    "rosterstatus", "season_exp", "from_year", "to_year", "round_number", "overall_pick", "height", "weight",
]
DIMENSION_COLUMNS = ["player_name"] + DIMENSION_ATTRIBUTES
# Dimension columns that are filled with their mean when missing.
DIMENSION_MEAN_FILLED = ["weight", "season_exp", "from_year", "to_year", "round_number", "overall_pick"]

# Panel output: period columns (Tm moved after the statistics), dimension attributes, then seq.
PANEL_COLUMNS = (
    ["Year", "Player", "Pos", "Age", "G"] + STAT_COLUMNS + ["Tm"] + DIMENSION_ATTRIBUTES + ["seq"]
)
PANEL_NUMERIC_COLUMNS = [c for c in PANEL_COLUMNS if c not in ("Player", "seq")]
PANEL_KEYS = ["Player", "Year", "seq"]

# Source codes of the union of the three feeds.
SOURCE_TOTALS = 0
SOURCE_LINES = 1
SOURCE_REGULAR = 2
SOURCE_PLAYOFFS = 3

# Model inputs.
FEATURES = [
    "Year", "Pos", "Age", "Tm", "G", "MP", "FGA", "FG3A", "FG2A", "FTA", "TRB", "AST", "STL", "BLK", "TOV", "PF",
    "season_exp", "round_number", "overall_pick", "height", "weight",
]
SCALED_COLUMNS = FEATURES + ["FG3", "FG2", "FT", "PTS"]
TARGET_STATS = ["PTS", "FG3", "FG2", "FT", "TRB", "AST", "BLK", "STL", "TOV"]
TARGET_COLUMNS = [f"target_{s}" for s in TARGET_STATS]

# Fantasy scoring weights per statistic (zero weights still propagate missing values).
SCORE_WEIGHTS = {
    "PTS": 1.0, "FG3": 0.0, "FG2": 0.0, "FT": 0.0, "TRB": 1.2, "AST": 1.5, "BLK": 3.0, "STL": 3.0, "TOV": -1.0,
}
NONZERO_SCORE_WEIGHTS = {k: v for k, v in SCORE_WEIGHTS.items() if v != 0.0}
DEFENSE_WEIGHTS = {"BLK": 1.0, "STL": 1.0}

# Default lineup rules: 5 per class, total cost 90.0-100.0 (in tenths), at most 2 per team.
DEFAULT_QUOTAS = {FRONTCOURT: 5, BACKCOURT: 5}
DEFAULT_MIN_COST = 900
DEFAULT_MAX_COST = 1000
DEFAULT_GROUP_CAP = 2

# Histogram bins and the relationship pairs of the exploratory profile.
HISTOGRAM_BINS = 20
PAIR_BINS = 10
DENSITY_PAIRS = [
    ("Age", "PTS"), ("PTS", "G"), ("FG", "FGA"), ("FG2", "FG2A"), ("FG3", "FG3A"), ("FT", "FTA"),
    ("TRB", "PTS"), ("STL", "BLK"), ("PF", "BLK"), ("AST", "PTS"), ("height", "weight"), ("overall_pick", "PTS"),
]

SEED = 42
TEST_FRACTION = 0.2
SEQUENCE_LENGTH = 5
FOREST_TREES = 100
FOREST_DEPTH = 5  # a hundred averaged trees of 32 leaves; each further level doubles the cost
SMALL_FOREST_GRID = [
    {"numTrees": trees, "maxDepth": depth, "minInstancesPerNode": leaf} for trees in (20, 50) for depth in (4, 7) for leaf in (1, 4)
]
