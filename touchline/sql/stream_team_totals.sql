-- uses: current_matches
WITH k AS (SELECT * FROM current_matches
           WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL AND HS IS NOT NULL AND "AS" IS NOT NULL
             AND HST IS NOT NULL AND AST IS NOT NULL AND FTR IN ('H', 'D', 'A')),
f AS (SELECT HomeTeam AS team, Date AS date, CASE FTR WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
             FTHG AS goals_for, FTAG AS goals_against FROM k
      UNION ALL
      SELECT AwayTeam, Date, CASE FTR WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END, FTAG, FTHG FROM k)
SELECT team, count(date) AS games, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
FROM f GROUP BY team
