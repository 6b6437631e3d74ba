-- uses: match_features
SELECT league_id, season, row_no,
       CASE WHEN (SELECT stddev_pop(HTGD) FROM match_features) = 0 THEN CASE WHEN HTGD IS NOT NULL THEN 0.0 END
            ELSE (HTGD - (SELECT avg(HTGD) FROM match_features)) / (SELECT stddev_pop(HTGD) FROM match_features) END AS HTGD,
       CASE WHEN (SELECT stddev_pop(ATGD) FROM match_features) = 0 THEN CASE WHEN ATGD IS NOT NULL THEN 0.0 END
            ELSE (ATGD - (SELECT avg(ATGD) FROM match_features)) / (SELECT stddev_pop(ATGD) FROM match_features) END AS ATGD,
       CASE WHEN (SELECT stddev_pop(HTP) FROM match_features) = 0 THEN CASE WHEN HTP IS NOT NULL THEN 0.0 END
            ELSE (HTP - (SELECT avg(HTP) FROM match_features)) / (SELECT stddev_pop(HTP) FROM match_features) END AS HTP,
       CASE WHEN (SELECT stddev_pop(ATP) FROM match_features) = 0 THEN CASE WHEN ATP IS NOT NULL THEN 0.0 END
            ELSE (ATP - (SELECT avg(ATP) FROM match_features)) / (SELECT stddev_pop(ATP) FROM match_features) END AS ATP
FROM match_features
