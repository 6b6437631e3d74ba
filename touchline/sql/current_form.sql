-- uses: current_matches
WITH g AS (
  SELECT league_id, row_no, 0 AS so, HomeTeam AS team,
         CASE FTR WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS res
  FROM current_matches WHERE season = '2026'
  UNION ALL
  SELECT league_id, row_no, 1, AwayTeam, CASE FTR WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END
  FROM current_matches WHERE season = '2026'),
r AS (SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY row_no DESC, so DESC) AS k,
             count(*) OVER (PARTITION BY league_id, team) AS games FROM g)
SELECT league_id, team, string_agg(res, '' ORDER BY k) AS form, any_value(games) AS games
FROM r WHERE k <= 5 GROUP BY league_id, team
