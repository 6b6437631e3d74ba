-- uses: current_matches, team_state
WITH m AS (
  SELECT c.league_id, c.season, c.row_no, c.HomeTeam, c.AwayTeam, c.FTR,
         c.row_no // (l.n_teams // 2) + 1 AS mw, c.row_no // (l.n_teams // 2) AS j
  FROM current_matches c JOIN leagues l USING (league_id)),
cnt AS (SELECT DISTINCT league_id, season, team, cnt FROM team_state)
SELECT m.league_id, m.season, m.row_no, m.mw, m.FTR,
       CAST(CASE WHEN m.j = 0 THEN 0 WHEN sh.n_null > 0 THEN NULL ELSE sh.cum_gd END AS BIGINT) AS HTGD,
       CAST(CASE WHEN m.j = 0 THEN 0 WHEN sa.n_null > 0 THEN NULL ELSE sa.cum_gd END AS BIGINT) AS ATGD,
       CAST(CASE WHEN m.j = 0 THEN 0 ELSE sh.cum_pts END AS BIGINT) AS HTP,
       CAST(CASE WHEN m.j = 0 THEN 0 ELSE sa.cum_pts END AS BIGINT) AS ATP,
       coalesce(h1.res, 'M') AS HM1, coalesce(a1.res, 'M') AS AM1,
       coalesce(h2.res, 'M') AS HM2, coalesce(a2.res, 'M') AS AM2,
       coalesce(h3.res, 'M') AS HM3, coalesce(a3.res, 'M') AS AM3
FROM m
JOIN cnt ch ON ch.league_id = m.league_id AND ch.season = m.season AND ch.team = m.HomeTeam
JOIN cnt ca ON ca.league_id = m.league_id AND ca.season = m.season AND ca.team = m.AwayTeam
LEFT JOIN team_state sh ON sh.league_id = m.league_id AND sh.season = m.season
     AND sh.team = m.HomeTeam AND sh.game_no = least(m.j, ch.cnt)
LEFT JOIN team_state sa ON sa.league_id = m.league_id AND sa.season = m.season
     AND sa.team = m.AwayTeam AND sa.game_no = least(m.j, ca.cnt)
LEFT JOIN team_state h1 ON h1.league_id = m.league_id AND h1.season = m.season AND h1.team = m.HomeTeam AND h1.game_no = m.mw - 1
LEFT JOIN team_state a1 ON a1.league_id = m.league_id AND a1.season = m.season AND a1.team = m.AwayTeam AND a1.game_no = m.mw - 1
LEFT JOIN team_state h2 ON h2.league_id = m.league_id AND h2.season = m.season AND h2.team = m.HomeTeam AND h2.game_no = m.mw - 2
LEFT JOIN team_state a2 ON a2.league_id = m.league_id AND a2.season = m.season AND a2.team = m.AwayTeam AND a2.game_no = m.mw - 2
LEFT JOIN team_state h3 ON h3.league_id = m.league_id AND h3.season = m.season AND h3.team = m.HomeTeam AND h3.game_no = m.mw - 3
LEFT JOIN team_state a3 ON a3.league_id = m.league_id AND a3.season = m.season AND a3.team = m.AwayTeam AND a3.game_no = m.mw - 3
