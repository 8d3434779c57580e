-- Season-totals rows with at most 4 of their 22 period cells missing.
SELECT Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM season_totals WHERE (CASE WHEN Year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Player IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Pos IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Age IS NULL THEN 1 ELSE 0 END) + (CASE WHEN Tm IS NULL THEN 1 ELSE 0 END) + (CASE WHEN G IS NULL THEN 1 ELSE 0 END) + (CASE WHEN MP IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FGA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG3A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FG2A IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FT IS NULL THEN 1 ELSE 0 END) + (CASE WHEN FTA IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TRB IS NULL THEN 1 ELSE 0 END) + (CASE WHEN AST IS NULL THEN 1 ELSE 0 END) + (CASE WHEN STL IS NULL THEN 1 ELSE 0 END) + (CASE WHEN BLK IS NULL THEN 1 ELSE 0 END) + (CASE WHEN TOV IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PF IS NULL THEN 1 ELSE 0 END) + (CASE WHEN PTS IS NULL THEN 1 ELSE 0 END) <= 4
