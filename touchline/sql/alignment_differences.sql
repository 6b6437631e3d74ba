-- uses: match_features, match_features_leak_free
SELECT a.league_id, a.season, count(*) AS n_rows,
       CAST(sum(CASE WHEN round(a.HTGD, 9) IS NOT DISTINCT FROM round(b.HTGD, 9)
                      AND round(a.ATGD, 9) IS NOT DISTINCT FROM round(b.ATGD, 9)
                      AND round(a.HTP, 9) IS NOT DISTINCT FROM round(b.HTP, 9)
                      AND round(a.ATP, 9) IS NOT DISTINCT FROM round(b.ATP, 9)
                      AND a.HM1 IS NOT DISTINCT FROM b.HM1 AND a.AM1 IS NOT DISTINCT FROM b.AM1
                      AND a.HM2 IS NOT DISTINCT FROM b.HM2 AND a.AM2 IS NOT DISTINCT FROM b.AM2
                      AND a.HM3 IS NOT DISTINCT FROM b.HM3 AND a.AM3 IS NOT DISTINCT FROM b.AM3
                 THEN 0 ELSE 1 END) AS BIGINT) AS n_differ
FROM match_features a LEFT JOIN match_features_leak_free b USING (league_id, season, row_no)
GROUP BY a.league_id, a.season
