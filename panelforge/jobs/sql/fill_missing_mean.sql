-- Person attributes with gaps filled by the column mean over all persons.
SELECT person_id,
  coalesce(weight, (SELECT avg(weight) FROM player_info)) AS weight,
  coalesce(season_exp, (SELECT avg(season_exp) FROM player_info)) AS season_exp,
  coalesce(from_year, (SELECT avg(from_year) FROM player_info)) AS from_year,
  coalesce(to_year, (SELECT avg(to_year) FROM player_info)) AS to_year
FROM player_info
