-- Rows each cleaning job drops, by feed and the first rule they fail.
SELECT table_name, rule, COUNT(*) AS rows FROM (
  SELECT 'season_totals' AS table_name, CASE WHEN bad_file THEN 'file_name' WHEN (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) > 4 THEN 'nulls' WHEN (CASE WHEN coalesce(Year, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Player, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Pos, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Age, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Tm, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(G, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(MP, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FGA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FT, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FTA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TRB, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(AST, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(STL, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(BLK, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TOV, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PF, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PTS, 0) = 0 THEN 1 ELSE 0 END) > 4 THEN 'zeros' END AS rule FROM (SELECT CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Year, Player, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, false AS bad_file FROM (SELECT * FROM season_totals))
  UNION ALL SELECT 'season_lines' AS table_name, CASE WHEN bad_file THEN 'file_name' WHEN (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) > 4 THEN 'nulls' WHEN (CASE WHEN coalesce(Year, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Player, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Pos, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Age, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Tm, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(G, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(MP, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FGA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FT, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FTA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TRB, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(AST, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(STL, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(BLK, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TOV, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PF, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PTS, 0) = 0 THEN 1 ELSE 0 END) > 4 THEN 'zeros' END AS rule FROM (SELECT CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Year, Player, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, false AS bad_file FROM (SELECT Year, Player, Pos, Age, Team AS Tm, Games AS G, Minutes_Played AS MP, Fields_Goal AS FG, Fields_Goal_Attempted AS FGA, Three_points_Field_Goal AS FG3, Three_points_Field_Goal_Attempted AS FG3A, Two_points_Field_Goal AS FG2, Two_points_Field_Goal_Attempted AS FG2A, Free_Throws AS FT, Free_Throws_Attempted AS FTA, Total_Rebounds AS TRB, Assists AS AST, Steals AS STL, Blocks AS BLK, Turnovers AS TOV, Personal_Fouls AS PF, Points AS PTS FROM season_lines))
  UNION ALL SELECT 'split_seasons' AS table_name, CASE WHEN bad_file THEN 'file_name' WHEN (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) > 4 THEN 'nulls' WHEN (CASE WHEN coalesce(Year, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Player, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Pos, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Age, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(Tm, '0') = '0' THEN 1 ELSE 0 END) + (CASE WHEN coalesce(G, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(MP, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FGA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG3A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FG2A, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FT, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(FTA, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TRB, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(AST, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(STL, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(BLK, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(TOV, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PF, 0) = 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(PTS, 0) = 0 THEN 1 ELSE 0 END) > 4 THEN 'zeros' END AS rule FROM (SELECT CAST(CASE Pos WHEN 'G' THEN 2 WHEN 'PG' THEN 2 WHEN 'SG' THEN 2 WHEN 'G-F' THEN 2 WHEN 'F-G' THEN 2 WHEN 'SG-SF' THEN 2 WHEN 'SG-PG' THEN 2 WHEN 'PG-SG' THEN 2 WHEN 'PG-SF' THEN 2 WHEN 'SG-PF' THEN 2 WHEN 'C' THEN 1 WHEN 'PF' THEN 1 WHEN 'SF' THEN 1 WHEN 'F' THEN 1 WHEN 'F-C' THEN 1 WHEN 'C-F' THEN 1 WHEN 'PF-C' THEN 1 WHEN 'C-PF' THEN 1 WHEN 'SF-PF' THEN 1 WHEN 'PF-SF' THEN 1 WHEN 'SF-SG' THEN 1 WHEN 'SF-PG' THEN 1 WHEN 'C-SF' THEN 1 WHEN 'SF-C' THEN 1 ELSE NULL END AS BIGINT) AS Pos, Year, Player, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, Year IS NULL AS bad_file FROM (SELECT CASE WHEN regexp_full_match(file_name, '[0-9]{4}to[0-9]{4}_(regular|playoffs)\.csv') AND CAST(substr(file_name, 7, 4) AS BIGINT) = CAST(substr(file_name, 1, 4) AS BIGINT) + 1 THEN CAST(substr(file_name, 7, 4) AS BIGINT) END AS Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS, file_name FROM split_seasons))
) WHERE rule IS NOT NULL GROUP BY table_name, rule
