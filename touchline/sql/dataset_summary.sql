-- uses: match_features
SELECT count(*) AS n_matches, CAST(10 AS INTEGER) AS n_features,
       CAST(coalesce(sum(label), 0) AS BIGINT) AS n_homewins,
       CASE WHEN count(*) > 0 THEN 100.0 * sum(label) / count(*) END AS win_rate
FROM match_features
