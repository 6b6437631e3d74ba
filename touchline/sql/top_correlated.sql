-- uses: correlation_matrix
SELECT CAST(row_number() OVER (ORDER BY abs(c.corr) DESC, p.pos) AS INTEGER) AS rank,
       c.feature_a AS feature, abs(c.corr) AS abs_corr
FROM correlation_matrix c
JOIN (VALUES ('HTGD', 0), ('ATGD', 1), ('HTP', 2), ('ATP', 3), ('HM1_D', 4), ('HM1_L', 5), ('HM1_M', 6), ('HM1_W', 7), ('AM1_D', 8), ('AM1_L', 9), ('AM1_M', 10), ('AM1_W', 11), ('HM2_D', 12), ('HM2_L', 13), ('HM2_M', 14), ('HM2_W', 15), ('AM2_D', 16), ('AM2_L', 17), ('AM2_M', 18), ('AM2_W', 19), ('HM3_D', 20), ('HM3_L', 21), ('HM3_M', 22), ('HM3_W', 23), ('AM3_D', 24), ('AM3_L', 25), ('AM3_M', 26), ('AM3_W', 27), ('label', 28)) AS p(feature, pos) ON p.feature = c.feature_a
WHERE c.feature_b = 'label' AND c.corr IS NOT NULL
QUALIFY rank <= 10
