-- Each labelled row's 21 features and nine targets as ordered arrays.
WITH l AS (SELECT * FROM (
  SELECT *, lead(PTS) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_PTS, lead(FG3) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_FG3, lead(FG2) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_FG2, lead(FT) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_FT, lead(TRB) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_TRB, lead(AST) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_AST, lead(BLK) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_BLK, lead(STL) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_STL, lead(TOV) OVER (PARTITION BY Player ORDER BY Year, seq) AS target_TOV
  FROM (WITH u AS (SELECT 0 AS source, * FROM (WITH coded AS (SELECT Year, Player, CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM (SELECT * FROM season_totals)),
kept AS (SELECT * FROM coded WHERE (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) <= 4),
filled AS (SELECT coalesce(Year, 0) AS Year, coalesce(Player, '0') AS Player, coalesce(Pos, 0) AS Pos, coalesce(Age, 0) AS Age, coalesce(Tm, '0') AS Tm, coalesce(G, 0) AS G, coalesce(MP, 0) AS MP, coalesce(FG, 0) AS FG, coalesce(FGA, 0) AS FGA, coalesce(FG3, 0) AS FG3, coalesce(FG3A, 0) AS FG3A, coalesce(FG2, 0) AS FG2, coalesce(FG2A, 0) AS FG2A, coalesce(FT, 0) AS FT, coalesce(FTA, 0) AS FTA, coalesce(TRB, 0) AS TRB, coalesce(AST, 0) AS AST, coalesce(STL, 0) AS STL, coalesce(BLK, 0) AS BLK, coalesce(TOV, 0) AS TOV, coalesce(PF, 0) AS PF, coalesce(PTS, 0) AS PTS FROM kept),
ok AS (SELECT * FROM filled WHERE (CASE WHEN Year = 0 THEN 1 ELSE 0 END) + (CASE WHEN Player = '0' THEN 1 ELSE 0 END) + (CASE WHEN Pos = 0 THEN 1 ELSE 0 END) + (CASE WHEN Age = 0 THEN 1 ELSE 0 END) + (CASE WHEN Tm = '0' THEN 1 ELSE 0 END) + (CASE WHEN G = 0 THEN 1 ELSE 0 END) + (CASE WHEN MP = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG = 0 THEN 1 ELSE 0 END) + (CASE WHEN FGA = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FT = 0 THEN 1 ELSE 0 END) + (CASE WHEN FTA = 0 THEN 1 ELSE 0 END) + (CASE WHEN TRB = 0 THEN 1 ELSE 0 END) + (CASE WHEN AST = 0 THEN 1 ELSE 0 END) + (CASE WHEN STL = 0 THEN 1 ELSE 0 END) + (CASE WHEN BLK = 0 THEN 1 ELSE 0 END) + (CASE WHEN TOV = 0 THEN 1 ELSE 0 END) + (CASE WHEN PF = 0 THEN 1 ELSE 0 END) + (CASE WHEN PTS = 0 THEN 1 ELSE 0 END) <= 4)
SELECT Year, Player, Pos, Age, Tm, G, CAST(CAST(trunc(MP) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS MP, CAST(CAST(trunc(FG) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FG, CAST(CAST(trunc(FGA) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FGA, CAST(CAST(trunc(FG3) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FG3, CAST(CAST(trunc(FG3A) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FG3A, CAST(CAST(trunc(FG2) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FG2, CAST(CAST(trunc(FG2A) AS BIGINT) AS DOUBLE) / NULLIF(G, 0) AS FG2A, FT / NULLIF(G, 0) AS FT, FTA / NULLIF(G, 0) AS FTA, TRB / NULLIF(G, 0) AS TRB, AST / NULLIF(G, 0) AS AST, STL / NULLIF(G, 0) AS STL, BLK / NULLIF(G, 0) AS BLK, TOV / NULLIF(G, 0) AS TOV, PF / NULLIF(G, 0) AS PF, PTS / NULLIF(G, 0) AS PTS FROM ok
)
UNION ALL SELECT 1 AS source, * FROM (WITH coded AS (SELECT Year, Player, CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM (SELECT Year, Player, Pos, Age, Team AS Tm, Games AS G, Minutes_Played AS MP, Fields_Goal AS FG, Fields_Goal_Attempted AS FGA, Three_points_Field_Goal AS FG3, Three_points_Field_Goal_Attempted AS FG3A, Two_points_Field_Goal AS FG2, Two_points_Field_Goal_Attempted AS FG2A, Free_Throws AS FT, Free_Throws_Attempted AS FTA, Total_Rebounds AS TRB, Assists AS AST, Steals AS STL, Blocks AS BLK, Turnovers AS TOV, Personal_Fouls AS PF, Points AS PTS FROM season_lines)),
kept AS (SELECT * FROM coded WHERE (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) <= 4),
filled AS (SELECT coalesce(Year, 0) AS Year, coalesce(Player, '0') AS Player, coalesce(Pos, 0) AS Pos, coalesce(Age, 0) AS Age, coalesce(Tm, '0') AS Tm, coalesce(G, 0) AS G, coalesce(MP, 0) AS MP, coalesce(FG, 0) AS FG, coalesce(FGA, 0) AS FGA, coalesce(FG3, 0) AS FG3, coalesce(FG3A, 0) AS FG3A, coalesce(FG2, 0) AS FG2, coalesce(FG2A, 0) AS FG2A, coalesce(FT, 0) AS FT, coalesce(FTA, 0) AS FTA, coalesce(TRB, 0) AS TRB, coalesce(AST, 0) AS AST, coalesce(STL, 0) AS STL, coalesce(BLK, 0) AS BLK, coalesce(TOV, 0) AS TOV, coalesce(PF, 0) AS PF, coalesce(PTS, 0) AS PTS FROM kept),
ok AS (SELECT * FROM filled WHERE (CASE WHEN Year = 0 THEN 1 ELSE 0 END) + (CASE WHEN Player = '0' THEN 1 ELSE 0 END) + (CASE WHEN Pos = 0 THEN 1 ELSE 0 END) + (CASE WHEN Age = 0 THEN 1 ELSE 0 END) + (CASE WHEN Tm = '0' THEN 1 ELSE 0 END) + (CASE WHEN G = 0 THEN 1 ELSE 0 END) + (CASE WHEN MP = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG = 0 THEN 1 ELSE 0 END) + (CASE WHEN FGA = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FT = 0 THEN 1 ELSE 0 END) + (CASE WHEN FTA = 0 THEN 1 ELSE 0 END) + (CASE WHEN TRB = 0 THEN 1 ELSE 0 END) + (CASE WHEN AST = 0 THEN 1 ELSE 0 END) + (CASE WHEN STL = 0 THEN 1 ELSE 0 END) + (CASE WHEN BLK = 0 THEN 1 ELSE 0 END) + (CASE WHEN TOV = 0 THEN 1 ELSE 0 END) + (CASE WHEN PF = 0 THEN 1 ELSE 0 END) + (CASE WHEN PTS = 0 THEN 1 ELSE 0 END) <= 4)
SELECT Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM ok
)
UNION ALL SELECT CASE WHEN stage = 'playoffs' THEN 3 ELSE 2 END AS source, Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM (WITH coded AS (SELECT Year, Player, CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, stage FROM (SELECT CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END AS Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, CASE WHEN (CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END) IS NOT NULL THEN regexp_extract(file_name, '_(regular|playoffs)\.csv$', 1) END AS stage FROM split_seasons WHERE (CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END) IS NOT NULL)),
kept AS (SELECT * FROM coded WHERE (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) <= 4),
filled AS (SELECT coalesce(Year, 0) AS Year, coalesce(Player, '0') AS Player, coalesce(Pos, 0) AS Pos, coalesce(Age, 0) AS Age, coalesce(Tm, '0') AS Tm, coalesce(G, 0) AS G, coalesce(MP, 0) AS MP, coalesce(FG, 0) AS FG, coalesce(FGA, 0) AS FGA, coalesce(FG3, 0) AS FG3, coalesce(FG3A, 0) AS FG3A, coalesce(FG2, 0) AS FG2, coalesce(FG2A, 0) AS FG2A, coalesce(FT, 0) AS FT, coalesce(FTA, 0) AS FTA, coalesce(TRB, 0) AS TRB, coalesce(AST, 0) AS AST, coalesce(STL, 0) AS STL, coalesce(BLK, 0) AS BLK, coalesce(TOV, 0) AS TOV, coalesce(PF, 0) AS PF, coalesce(PTS, 0) AS PTS, stage FROM kept),
ok AS (SELECT * FROM filled WHERE (CASE WHEN Year = 0 THEN 1 ELSE 0 END) + (CASE WHEN Player = '0' THEN 1 ELSE 0 END) + (CASE WHEN Pos = 0 THEN 1 ELSE 0 END) + (CASE WHEN Age = 0 THEN 1 ELSE 0 END) + (CASE WHEN Tm = '0' THEN 1 ELSE 0 END) + (CASE WHEN G = 0 THEN 1 ELSE 0 END) + (CASE WHEN MP = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG = 0 THEN 1 ELSE 0 END) + (CASE WHEN FGA = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FT = 0 THEN 1 ELSE 0 END) + (CASE WHEN FTA = 0 THEN 1 ELSE 0 END) + (CASE WHEN TRB = 0 THEN 1 ELSE 0 END) + (CASE WHEN AST = 0 THEN 1 ELSE 0 END) + (CASE WHEN STL = 0 THEN 1 ELSE 0 END) + (CASE WHEN BLK = 0 THEN 1 ELSE 0 END) + (CASE WHEN TOV = 0 THEN 1 ELSE 0 END) + (CASE WHEN PF = 0 THEN 1 ELSE 0 END) + (CASE WHEN PTS = 0 THEN 1 ELSE 0 END) <= 4)
SELECT Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, stage FROM ok
)
),
codes AS (SELECT Tm, CAST(row_number() OVER (ORDER BY Tm) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT Tm FROM u)),
dim AS (WITH pairs AS (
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
FROM complete WHERE (CASE WHEN player_name = '0' THEN 1 ELSE 0 END) + (CASE WHEN rosterstatus = 0 THEN 1 ELSE 0 END) + (CASE WHEN season_exp = 0 THEN 1 ELSE 0 END) + (CASE WHEN from_year = 0 THEN 1 ELSE 0 END) + (CASE WHEN to_year = 0 THEN 1 ELSE 0 END) + (CASE WHEN round_number = 0 THEN 1 ELSE 0 END) + (CASE WHEN overall_pick = 0 THEN 1 ELSE 0 END) + (CASE WHEN height = 0 THEN 1 ELSE 0 END) + (CASE WHEN weight = 0 THEN 1 ELSE 0 END) < 2),
j AS (
  SELECT u.source, u.Year, u.Player, u.Pos, u.Age, u.G, u.MP, u.FG, u.FGA, u.FG3, u.FG3A, u.FG2, u.FG2A, u.FT, u.FTA, u.TRB, u.AST, u.STL, u.BLK, u.TOV, u.PF, u.PTS, c.code AS Tm,
         CAST(d.rosterstatus AS DOUBLE) AS rosterstatus, CAST(d.season_exp AS DOUBLE) AS season_exp, CAST(d.from_year AS DOUBLE) AS from_year, CAST(d.to_year AS DOUBLE) AS to_year, CAST(d.round_number AS DOUBLE) AS round_number, CAST(d.overall_pick AS DOUBLE) AS overall_pick, CAST(d.height AS DOUBLE) AS height, CAST(d.weight AS DOUBLE) AS weight
  FROM u JOIN codes c ON u.Tm = c.Tm LEFT JOIN dim d ON u.Player = d.player_name
),
f AS (
  SELECT source, Year, Player, Pos, Age, G,
  coalesce(MP, (SELECT avg(MP) FROM j)) AS MP, coalesce(FG, (SELECT avg(FG) FROM j)) AS FG, coalesce(FGA, (SELECT avg(FGA) FROM j)) AS FGA, coalesce(FG3, (SELECT avg(FG3) FROM j)) AS FG3, coalesce(FG3A, (SELECT avg(FG3A) FROM j)) AS FG3A, coalesce(FG2, (SELECT avg(FG2) FROM j)) AS FG2, coalesce(FG2A, (SELECT avg(FG2A) FROM j)) AS FG2A, coalesce(FT, (SELECT avg(FT) FROM j)) AS FT, coalesce(FTA, (SELECT avg(FTA) FROM j)) AS FTA, coalesce(TRB, (SELECT avg(TRB) FROM j)) AS TRB, coalesce(AST, (SELECT avg(AST) FROM j)) AS AST, coalesce(STL, (SELECT avg(STL) FROM j)) AS STL, coalesce(BLK, (SELECT avg(BLK) FROM j)) AS BLK, coalesce(TOV, (SELECT avg(TOV) FROM j)) AS TOV, coalesce(PF, (SELECT avg(PF) FROM j)) AS PF, coalesce(PTS, (SELECT avg(PTS) FROM j)) AS PTS, Tm,
  coalesce(rosterstatus, (SELECT avg(rosterstatus) FROM j)) AS rosterstatus, coalesce(season_exp, (SELECT avg(season_exp) FROM j)) AS season_exp, coalesce(from_year, (SELECT avg(from_year) FROM j)) AS from_year, coalesce(to_year, (SELECT avg(to_year) FROM j)) AS to_year, coalesce(round_number, (SELECT avg(round_number) FROM j)) AS round_number, coalesce(overall_pick, (SELECT avg(overall_pick) FROM j)) AS overall_pick, coalesce(height, (SELECT avg(height) FROM j)) AS height, coalesce(weight, (SELECT avg(weight) FROM j)) AS weight
  FROM j
)
SELECT Year, Player, Pos, Age, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, Tm, rosterstatus, season_exp, from_year, to_year, round_number, overall_pick, height, weight,
  CAST(row_number() OVER (PARTITION BY Player, Year ORDER BY source ASC, G DESC NULLS LAST, Pos ASC NULLS FIRST, Age ASC NULLS FIRST, MP ASC NULLS FIRST, FG ASC NULLS FIRST, FGA ASC NULLS FIRST, FG3 ASC NULLS FIRST, FG3A ASC NULLS FIRST, FG2 ASC NULLS FIRST, FG2A ASC NULLS FIRST, FT ASC NULLS FIRST, FTA ASC NULLS FIRST, TRB ASC NULLS FIRST, AST ASC NULLS FIRST, STL ASC NULLS FIRST, BLK ASC NULLS FIRST, TOV ASC NULLS FIRST, PF ASC NULLS FIRST, PTS ASC NULLS FIRST, Tm ASC NULLS FIRST, rosterstatus ASC NULLS FIRST, season_exp ASC NULLS FIRST, from_year ASC NULLS FIRST, to_year ASC NULLS FIRST, round_number ASC NULLS FIRST, overall_pick ASC NULLS FIRST, height ASC NULLS FIRST, weight ASC NULLS FIRST) - 1 AS BIGINT) AS seq
FROM f)
) WHERE target_PTS IS NOT NULL AND target_FG3 IS NOT NULL AND target_FG2 IS NOT NULL AND target_FT IS NOT NULL AND target_TRB IS NOT NULL AND target_AST IS NOT NULL AND target_BLK IS NOT NULL AND target_STL IS NOT NULL AND target_TOV IS NOT NULL)
SELECT Player, Year, seq, [CAST(Year AS DOUBLE), CAST(Pos AS DOUBLE), CAST(Age AS DOUBLE), CAST(Tm AS DOUBLE), CAST(G AS DOUBLE), CAST(MP AS DOUBLE), CAST(FGA AS DOUBLE), CAST(FG3A AS DOUBLE), CAST(FG2A AS DOUBLE), CAST(FTA AS DOUBLE), CAST(TRB AS DOUBLE), CAST(AST AS DOUBLE), CAST(STL AS DOUBLE), CAST(BLK AS DOUBLE), CAST(TOV AS DOUBLE), CAST(PF AS DOUBLE), CAST(season_exp AS DOUBLE), CAST(round_number AS DOUBLE), CAST(overall_pick AS DOUBLE), CAST(height AS DOUBLE), CAST(weight AS DOUBLE)] AS features,
  [target_PTS, target_FG3, target_FG2, target_FT, target_TRB, target_AST, target_BLK, target_STL, target_TOV] AS targets
FROM l
