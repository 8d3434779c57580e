-- Counting columns truncated toward zero.
SELECT Year, Player, Tm, CAST(trunc(MP) AS BIGINT) AS MP, CAST(trunc(FG) AS BIGINT) AS FG, CAST(trunc(FGA) AS BIGINT) AS FGA, CAST(trunc(FG3) AS BIGINT) AS FG3, CAST(trunc(FG3A) AS BIGINT) AS FG3A, CAST(trunc(FG2) AS BIGINT) AS FG2, CAST(trunc(FG2A) AS BIGINT) AS FG2A FROM season_totals
