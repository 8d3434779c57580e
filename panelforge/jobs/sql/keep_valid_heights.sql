-- Persons whose height text has the spreadsheet date form.
SELECT person_id, height FROM player_info WHERE height IS NOT NULL AND regexp_full_match(height, '[0-9]{1,2}-[A-Za-z]{3}')
