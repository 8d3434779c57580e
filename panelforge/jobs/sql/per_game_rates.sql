-- Season totals divided by games played; no games gives null.
SELECT Year, Player, Tm, G, CAST(MP AS DOUBLE) / NULLIF(G, 0) AS MP, CAST(FG AS DOUBLE) / NULLIF(G, 0) AS FG, CAST(FGA AS DOUBLE) / NULLIF(G, 0) AS FGA, CAST(FG3 AS DOUBLE) / NULLIF(G, 0) AS FG3, CAST(FG3A AS DOUBLE) / NULLIF(G, 0) AS FG3A, CAST(FG2 AS DOUBLE) / NULLIF(G, 0) AS FG2, CAST(FG2A AS DOUBLE) / NULLIF(G, 0) AS FG2A, CAST(FT AS DOUBLE) / NULLIF(G, 0) AS FT, CAST(FTA AS DOUBLE) / NULLIF(G, 0) AS FTA, CAST(TRB AS DOUBLE) / NULLIF(G, 0) AS TRB, CAST(AST AS DOUBLE) / NULLIF(G, 0) AS AST, CAST(STL AS DOUBLE) / NULLIF(G, 0) AS STL, CAST(BLK AS DOUBLE) / NULLIF(G, 0) AS BLK, CAST(TOV AS DOUBLE) / NULLIF(G, 0) AS TOV, CAST(PF AS DOUBLE) / NULLIF(G, 0) AS PF, CAST(PTS AS DOUBLE) / NULLIF(G, 0) AS PTS FROM season_totals
