-- The single person of the register whose name and years fit each player name and season.
WITH seasons AS (
    SELECT Player, Year FROM season_totals
    UNION
    SELECT Player, Year FROM season_lines
    UNION
    SELECT Player, CAST(substr(file_name, 7, 4) AS BIGINT) FROM split_seasons
    WHERE regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv')
      AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1
), spellings AS (
    SELECT Player AS name FROM seasons UNION SELECT display_first_last FROM player_info
), starless AS (
    SELECT name, regexp_replace(regexp_replace(nfc_normalize(name), '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g'), '\*$', '') AS plain
    FROM spellings
), keyed AS (
    SELECT name, lower(trim(regexp_replace(plain, '[\s\x{85}\p{Z}]+', ' ', 'g'))) AS key FROM starless
), persons AS (
    SELECT person_id, key, from_year, to_year FROM player_info JOIN keyed ON name = display_first_last
)
SELECT s.Player, s.Year,
       CASE WHEN count(person_id) = 1 THEN min(person_id) END AS person_id,
       count(person_id) AS candidates
FROM seasons s
JOIN keyed k ON k.name = s.Player
LEFT JOIN persons p ON p.key = k.key
    AND (from_year IS NULL OR isnan(from_year) OR from_year <= s.Year)
    AND (to_year IS NULL OR isnan(to_year) OR s.Year <= to_year)
GROUP BY s.Player, s.Year
