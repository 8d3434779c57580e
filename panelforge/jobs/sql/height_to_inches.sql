-- Repaired heights: month number as feet, leading number as inches.
SELECT person_id, height, CAST(12 * (CASE split_part(height, '-', 2) WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 ELSE 0 END) + CAST(split_part(height, '-', 1) AS BIGINT) AS BIGINT) AS inches FROM player_info WHERE height IS NOT NULL AND regexp_full_match(height, '[0-9]{1,2}-[A-Za-z]{3}')
