-- uses: correlation_matrix, top_correlated
SELECT feature_a, feature_b, corr FROM correlation_matrix
WHERE feature_a IN (SELECT feature FROM top_correlated) AND feature_b IN (SELECT feature FROM top_correlated)
