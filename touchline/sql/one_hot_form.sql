-- uses: match_features
-- Every form column holds D, L, M and W in the feed tables.
SELECT league_id, season, row_no,
       CAST(CASE WHEN HM1 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS HM1_D,
       CAST(CASE WHEN HM1 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS HM1_L,
       CAST(CASE WHEN HM1 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS HM1_M,
       CAST(CASE WHEN HM1 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS HM1_W,
       CAST(CASE WHEN AM1 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS AM1_D,
       CAST(CASE WHEN AM1 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS AM1_L,
       CAST(CASE WHEN AM1 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS AM1_M,
       CAST(CASE WHEN AM1 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS AM1_W,
       CAST(CASE WHEN HM2 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS HM2_D,
       CAST(CASE WHEN HM2 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS HM2_L,
       CAST(CASE WHEN HM2 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS HM2_M,
       CAST(CASE WHEN HM2 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS HM2_W,
       CAST(CASE WHEN AM2 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS AM2_D,
       CAST(CASE WHEN AM2 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS AM2_L,
       CAST(CASE WHEN AM2 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS AM2_M,
       CAST(CASE WHEN AM2 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS AM2_W,
       CAST(CASE WHEN HM3 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS HM3_D,
       CAST(CASE WHEN HM3 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS HM3_L,
       CAST(CASE WHEN HM3 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS HM3_M,
       CAST(CASE WHEN HM3 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS HM3_W,
       CAST(CASE WHEN AM3 = 'D' THEN 1 ELSE 0 END AS INTEGER) AS AM3_D,
       CAST(CASE WHEN AM3 = 'L' THEN 1 ELSE 0 END AS INTEGER) AS AM3_L,
       CAST(CASE WHEN AM3 = 'M' THEN 1 ELSE 0 END AS INTEGER) AS AM3_M,
       CAST(CASE WHEN AM3 = 'W' THEN 1 ELSE 0 END AS INTEGER) AS AM3_W
FROM match_features
