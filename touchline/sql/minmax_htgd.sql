-- uses: match_features
SELECT league_id, season, row_no,
       CASE WHEN (SELECT max(HTGD) - min(HTGD) FROM match_features) <> 0
            THEN (HTGD - (SELECT min(HTGD) FROM match_features)) / (SELECT max(HTGD) - min(HTGD) FROM match_features)
       END AS HTGD_scaled
FROM match_features
