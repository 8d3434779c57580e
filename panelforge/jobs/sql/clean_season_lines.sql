-- Cleaned long-header feed as period rows.
WITH coded AS (SELECT Year, Player, CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM (SELECT Year, Player, Pos, Age, Team AS Tm, Games AS G, Minutes_Played AS MP, Fields_Goal AS FG, Fields_Goal_Attempted AS FGA, Three_points_Field_Goal AS FG3, Three_points_Field_Goal_Attempted AS FG3A, Two_points_Field_Goal AS FG2, Two_points_Field_Goal_Attempted AS FG2A, Free_Throws AS FT, Free_Throws_Attempted AS FTA, Total_Rebounds AS TRB, Assists AS AST, Steals AS STL, Blocks AS BLK, Turnovers AS TOV, Personal_Fouls AS PF, Points AS PTS FROM season_lines)),
kept AS (SELECT * FROM coded WHERE (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) <= 4),
filled AS (SELECT coalesce(Year, 0) AS Year, coalesce(Player, '0') AS Player, coalesce(Pos, 0) AS Pos, coalesce(Age, 0) AS Age, coalesce(Tm, '0') AS Tm, coalesce(G, 0) AS G, coalesce(MP, 0) AS MP, coalesce(FG, 0) AS FG, coalesce(FGA, 0) AS FGA, coalesce(FG3, 0) AS FG3, coalesce(FG3A, 0) AS FG3A, coalesce(FG2, 0) AS FG2, coalesce(FG2A, 0) AS FG2A, coalesce(FT, 0) AS FT, coalesce(FTA, 0) AS FTA, coalesce(TRB, 0) AS TRB, coalesce(AST, 0) AS AST, coalesce(STL, 0) AS STL, coalesce(BLK, 0) AS BLK, coalesce(TOV, 0) AS TOV, coalesce(PF, 0) AS PF, coalesce(PTS, 0) AS PTS FROM kept),
ok AS (SELECT * FROM filled WHERE (CASE WHEN Year = 0 THEN 1 ELSE 0 END) + (CASE WHEN Player = '0' THEN 1 ELSE 0 END) + (CASE WHEN Pos = 0 THEN 1 ELSE 0 END) + (CASE WHEN Age = 0 THEN 1 ELSE 0 END) + (CASE WHEN Tm = '0' THEN 1 ELSE 0 END) + (CASE WHEN G = 0 THEN 1 ELSE 0 END) + (CASE WHEN MP = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG = 0 THEN 1 ELSE 0 END) + (CASE WHEN FGA = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FT = 0 THEN 1 ELSE 0 END) + (CASE WHEN FTA = 0 THEN 1 ELSE 0 END) + (CASE WHEN TRB = 0 THEN 1 ELSE 0 END) + (CASE WHEN AST = 0 THEN 1 ELSE 0 END) + (CASE WHEN STL = 0 THEN 1 ELSE 0 END) + (CASE WHEN BLK = 0 THEN 1 ELSE 0 END) + (CASE WHEN TOV = 0 THEN 1 ELSE 0 END) + (CASE WHEN PF = 0 THEN 1 ELSE 0 END) + (CASE WHEN PTS = 0 THEN 1 ELSE 0 END) <= 4)
SELECT Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM ok
