-- Season-totals rows with at most 4 of their 22 period cells equal to zero.
SELECT Year, Player, Pos, Age, Tm, G, MP, FG, FGA, FG3, FG3A, FG2, FG2A, FT, FTA, TRB, AST, STL, BLK, TOV, PF, PTS FROM season_totals WHERE (CASE WHEN Year = 0 THEN 1 ELSE 0 END) + (CASE WHEN Player = '0' THEN 1 ELSE 0 END) + (CASE WHEN Pos = '0' THEN 1 ELSE 0 END) + (CASE WHEN Age = 0 THEN 1 ELSE 0 END) + (CASE WHEN Tm = '0' THEN 1 ELSE 0 END) + (CASE WHEN G = 0 THEN 1 ELSE 0 END) + (CASE WHEN MP = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG = 0 THEN 1 ELSE 0 END) + (CASE WHEN FGA = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG3A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2 = 0 THEN 1 ELSE 0 END) + (CASE WHEN FG2A = 0 THEN 1 ELSE 0 END) + (CASE WHEN FT = 0 THEN 1 ELSE 0 END) + (CASE WHEN FTA = 0 THEN 1 ELSE 0 END) + (CASE WHEN TRB = 0 THEN 1 ELSE 0 END) + (CASE WHEN AST = 0 THEN 1 ELSE 0 END) + (CASE WHEN STL = 0 THEN 1 ELSE 0 END) + (CASE WHEN BLK = 0 THEN 1 ELSE 0 END) + (CASE WHEN TOV = 0 THEN 1 ELSE 0 END) + (CASE WHEN PF = 0 THEN 1 ELSE 0 END) + (CASE WHEN PTS = 0 THEN 1 ELSE 0 END) <= 4
