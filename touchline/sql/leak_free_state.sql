-- uses: current_matches, team_state
WITH m AS (
  SELECT c.league_id, c.season, c.row_no, c.HomeTeam, c.AwayTeam, c.FTR,
         c.row_no // (l.n_teams // 2) + 1 AS mw
  FROM current_matches c JOIN leagues l USING (league_id)),
e AS (
  SELECT m.league_id, m.season, m.row_no, 'H' AS side, m.HomeTeam AS team,
         (SELECT count(*) FROM team_state t WHERE t.league_id = m.league_id AND t.season = m.season
            AND t.team = m.HomeTeam AND t.row_no < m.row_no) AS earlier FROM m
  UNION ALL
  SELECT m.league_id, m.season, m.row_no, 'A', m.AwayTeam,
         (SELECT count(*) FROM team_state t WHERE t.league_id = m.league_id AND t.season = m.season
            AND t.team = m.AwayTeam AND t.row_no < m.row_no) FROM m),
v AS (
  SELECT e.*, CASE WHEN e.earlier = 0 THEN 0 WHEN s.n_null > 0 THEN NULL ELSE s.cum_gd END AS gd,
         CASE WHEN e.earlier = 0 THEN 0 ELSE s.cum_pts END AS pts,
         coalesce(f1.res, 'M') AS f1, coalesce(f2.res, 'M') AS f2, coalesce(f3.res, 'M') AS f3
  FROM e
  LEFT JOIN team_state s ON s.league_id = e.league_id AND s.season = e.season AND s.team = e.team AND s.game_no = e.earlier
  LEFT JOIN team_state f1 ON f1.league_id = e.league_id AND f1.season = e.season AND f1.team = e.team AND f1.game_no = e.earlier
  LEFT JOIN team_state f2 ON f2.league_id = e.league_id AND f2.season = e.season AND f2.team = e.team AND f2.game_no = e.earlier - 1
  LEFT JOIN team_state f3 ON f3.league_id = e.league_id AND f3.season = e.season AND f3.team = e.team AND f3.game_no = e.earlier - 2)
SELECT m.league_id, m.season, m.row_no, m.mw, m.FTR,
       CAST(h.gd AS BIGINT) AS HTGD, CAST(a.gd AS BIGINT) AS ATGD,
       CAST(h.pts AS BIGINT) AS HTP, CAST(a.pts AS BIGINT) AS ATP,
       h.f1 AS HM1, a.f1 AS AM1, h.f2 AS HM2, a.f2 AS AM2, h.f3 AS HM3, a.f3 AS AM3
FROM m
JOIN v h ON h.league_id = m.league_id AND h.season = m.season AND h.row_no = m.row_no AND h.side = 'H'
JOIN v a ON a.league_id = m.league_id AND a.season = m.season AND a.row_no = m.row_no AND a.side = 'A'
