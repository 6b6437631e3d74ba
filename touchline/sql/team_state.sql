-- uses: team_games
SELECT *,
       sum(gd) OVER w AS cum_gd,
       sum(CASE WHEN gd IS NULL THEN 1 ELSE 0 END) OVER w AS n_null,
       sum(pts) OVER w AS cum_pts
FROM team_games
WINDOW w AS (PARTITION BY league_id, season, team ORDER BY game_no ROWS UNBOUNDED PRECEDING)
