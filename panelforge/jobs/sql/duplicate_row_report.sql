SELECT 'player_info' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM player_info GROUP BY ALL)
UNION ALL
SELECT 'draft_history' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM draft_history GROUP BY ALL)
UNION ALL
SELECT 'season_totals' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM season_totals GROUP BY ALL)
UNION ALL
SELECT 'season_lines' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM season_lines GROUP BY ALL)
UNION ALL
SELECT 'split_seasons' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM split_seasons GROUP BY ALL)
UNION ALL
SELECT 'salaries' AS table_name, CAST(sum(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(sum(n) - COUNT(*) AS BIGINT) AS repeated_rows, max(n) AS max_copies FROM (SELECT *, COUNT(*) AS n FROM salaries GROUP BY ALL)
