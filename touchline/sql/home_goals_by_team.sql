-- uses: current_matches
SELECT league_id, season, HomeTeam AS team, CAST(coalesce(sum(FTHG), 0) AS BIGINT) AS home_goals
FROM current_matches GROUP BY ALL
