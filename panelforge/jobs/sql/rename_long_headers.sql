-- The long-header feed under the standard short names and period order.
SELECT Year, Player, Pos, Age, Team AS Tm, Games AS G, Minutes_Played AS MP, Fields_Goal AS FG, Fields_Goal_Attempted AS FGA, Three_points_Field_Goal AS FG3, Three_points_Field_Goal_Attempted AS FG3A, Two_points_Field_Goal AS FG2, Two_points_Field_Goal_Attempted AS FG2A, Free_Throws AS FT, Free_Throws_Attempted AS FTA, Total_Rebounds AS TRB, Assists AS AST, Steals AS STL, Blocks AS BLK, Turnovers AS TOV, Personal_Fouls AS PF, Points AS PTS FROM season_lines
