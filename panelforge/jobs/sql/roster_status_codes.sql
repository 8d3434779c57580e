-- Roster status code: 1 for exactly 'Active', 2 otherwise.
SELECT person_id, CAST(CASE WHEN rosterstatus = 'Active' THEN 1 ELSE 2 END AS BIGINT) AS status_code FROM player_info
