-- uses: current_matches
WITH sides AS (
  SELECT league_id, season, HomeTeam AS team, FTHG AS gf, FTAG AS ga,
         CASE FTR WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS res
  FROM current_matches WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTR IN ('H', 'D', 'A')
  UNION ALL
  SELECT league_id, season, AwayTeam, FTAG, FTHG,
         CASE FTR WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END
  FROM current_matches WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL AND FTR IN ('H', 'D', 'A')),
t AS (
  SELECT league_id, season, team, count(*) AS played,
         CAST(sum(CASE WHEN res = 'W' THEN 1 ELSE 0 END) AS BIGINT) AS won,
         CAST(sum(CASE WHEN res = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
         CAST(sum(CASE WHEN res = 'L' THEN 1 ELSE 0 END) AS BIGINT) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY ALL)
SELECT a.league_id, a.season, a.team, a.played, a.won, a.drawn, a.lost, a.goals_for,
       a.goals_against, a.goals_for - a.goals_against AS goal_diff,
       3 * a.won + a.drawn AS points,
       CAST(1 + (SELECT count(*) FROM t b
                 WHERE b.league_id = a.league_id AND b.season = a.season
                   AND (3 * b.won + b.drawn > 3 * a.won + a.drawn
                        OR (3 * b.won + b.drawn = 3 * a.won + a.drawn
                            AND b.goals_for - b.goals_against > a.goals_for - a.goals_against)
                        OR (3 * b.won + b.drawn = 3 * a.won + a.drawn
                            AND b.goals_for - b.goals_against = a.goals_for - a.goals_against
                            AND b.goals_for > a.goals_for))) AS INTEGER) AS position
FROM t a
