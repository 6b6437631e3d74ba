-- uses: current_matches
SELECT league_id, season, count(*) AS matches,
       CAST(sum(CASE WHEN FTR = 'H' THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(sum(CASE WHEN FTR = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(sum(CASE WHEN FTR = 'A' THEN 1 ELSE 0 END) AS BIGINT) AS away_wins,
       CAST(coalesce(sum(FTHG + FTAG), 0) AS BIGINT) AS goals,
       sum(CASE WHEN FTR = 'H' THEN 1 ELSE 0 END) / count(*) AS home_win_rate
FROM current_matches GROUP BY ALL
