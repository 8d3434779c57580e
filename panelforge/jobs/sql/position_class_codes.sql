-- Court class of every raw position text of the three season feeds, with its row count.
WITH p AS (
  SELECT Pos FROM season_totals UNION ALL SELECT Pos FROM season_lines UNION ALL SELECT Pos FROM split_seasons
)
SELECT Pos AS pos, CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS class, COUNT(*) AS rows FROM p GROUP BY Pos
