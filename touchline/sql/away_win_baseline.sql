-- uses: complete_seasons
SELECT league_id, season, count(*) AS matches,
       avg(CASE WHEN FTR = 'A' THEN 1 ELSE 0 END) AS accuracy
FROM complete_seasons GROUP BY league_id, season
