-- uses: current_matches
-- Subject: the home team of the first current match (smallest league, season, row).
WITH f AS (SELECT league_id, season, HomeTeam FROM current_matches
           ORDER BY league_id, season, row_no LIMIT 1)
SELECT CAST(coalesce(sum(c.FTHG), 0) AS BIGINT) AS home_goals
FROM current_matches c
JOIN f ON c.league_id = f.league_id AND c.season = f.season AND c.HomeTeam = f.HomeTeam
