-- Player-seasons delivered by two or more season feeds.
WITH r AS (
  SELECT Player, Year, 'totals' AS src FROM season_totals
  UNION ALL SELECT Player, Year, 'lines' FROM season_lines
  UNION ALL SELECT Player, CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END AS Year, CASE WHEN (CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END) IS NOT NULL THEN regexp_extract(file_name, '_(regular|playoffs)\.csv$', 1) END AS src FROM split_seasons WHERE (CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END) IS NOT NULL
)
SELECT Player, Year, list_sort(list(DISTINCT src)) AS sources, COUNT(*) AS rows
FROM r GROUP BY Player, Year HAVING COUNT(DISTINCT src) >= 2
