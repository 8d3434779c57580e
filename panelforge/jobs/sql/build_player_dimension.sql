-- The nine-column player dimension.
WITH pairs AS (
  SELECT i.display_first_last AS player_name, i.height, i.weight, i.season_exp, i.rosterstatus, i.from_year, i.to_year,
         d.round_number, d.overall_pick
  FROM player_info i JOIN draft_history d ON i.display_first_last = d.player_name
), kept AS (
  SELECT player_name, CAST(CASE WHEN rosterstatus = 'Active' THEN 1 ELSE 2 END AS BIGINT) AS rosterstatus,
         season_exp, from_year, to_year, CAST(round_number AS DOUBLE) AS round_number,
         CAST(overall_pick AS DOUBLE) AS overall_pick, CAST(12 * (CASE split_part(height, '-', 2) WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 ELSE 0 END) + CAST(split_part(height, '-', 1) AS BIGINT) AS BIGINT) AS height, weight
  FROM pairs WHERE height IS NOT NULL AND regexp_full_match(height, '[0-9]{1,2}-[A-Za-z]{3}')
), filled AS (
  SELECT player_name, rosterstatus,
  coalesce(season_exp, (SELECT avg(season_exp) FROM kept)) AS season_exp, coalesce(from_year, (SELECT avg(from_year) FROM kept)) AS from_year, coalesce(to_year, (SELECT avg(to_year) FROM kept)) AS to_year, coalesce(round_number, (SELECT avg(round_number) FROM kept)) AS round_number, coalesce(overall_pick, (SELECT avg(overall_pick) FROM kept)) AS overall_pick, height, coalesce(weight, (SELECT avg(weight) FROM kept)) AS weight
  FROM kept
), complete AS (
  SELECT * FROM filled WHERE player_name IS NOT NULL AND rosterstatus IS NOT NULL AND season_exp IS NOT NULL AND from_year IS NOT NULL AND to_year IS NOT NULL AND round_number IS NOT NULL AND overall_pick IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
)
SELECT player_name, CAST(trunc(rosterstatus) AS BIGINT) AS rosterstatus, CAST(trunc(season_exp) AS BIGINT) AS season_exp, CAST(trunc(from_year) AS BIGINT) AS from_year, CAST(trunc(to_year) AS BIGINT) AS to_year, CAST(trunc(round_number) AS BIGINT) AS round_number, CAST(trunc(overall_pick) AS BIGINT) AS overall_pick, CAST(trunc(height) AS BIGINT) AS height, CAST(trunc(weight) AS BIGINT) AS weight
FROM complete WHERE (CASE WHEN player_name = '0' THEN 1 ELSE 0 END) + (CASE WHEN rosterstatus = 0 THEN 1 ELSE 0 END) + (CASE WHEN season_exp = 0 THEN 1 ELSE 0 END) + (CASE WHEN from_year = 0 THEN 1 ELSE 0 END) + (CASE WHEN to_year = 0 THEN 1 ELSE 0 END) + (CASE WHEN round_number = 0 THEN 1 ELSE 0 END) + (CASE WHEN overall_pick = 0 THEN 1 ELSE 0 END) + (CASE WHEN height = 0 THEN 1 ELSE 0 END) + (CASE WHEN weight = 0 THEN 1 ELSE 0 END) < 2
