-- Season totals with missing cells replaced by 0 or '0'.
SELECT coalesce(Year, 0) AS Year, coalesce(Player, '0') AS Player, coalesce(Pos, '0') AS Pos, coalesce(Age, 0) AS Age, coalesce(Tm, '0') AS Tm, coalesce(G, 0) AS G, coalesce(MP, 0) AS MP, coalesce(FG, 0) AS FG, coalesce(FGA, 0) AS FGA, coalesce(FG3, 0) AS FG3, coalesce(FG3A, 0) AS FG3A, coalesce(FG2, 0) AS FG2, coalesce(FG2A, 0) AS FG2A, coalesce(FT, 0) AS FT, coalesce(FTA, 0) AS FTA, coalesce(TRB, 0) AS TRB, coalesce(AST, 0) AS AST, coalesce(STL, 0) AS STL, coalesce(BLK, 0) AS BLK, coalesce(TOV, 0) AS TOV, coalesce(PF, 0) AS PF, coalesce(PTS, 0) AS PTS FROM season_totals
