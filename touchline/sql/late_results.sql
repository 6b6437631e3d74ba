-- uses: current_matches
WITH d AS (
  SELECT league_id, season, row_no, ingested_at,
         CASE WHEN regexp_matches(trim(Date), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(trim(Date), '%d/%m/%Y')
              WHEN regexp_matches(trim(Date), '^\d{1,2}/\d{1,2}/\d{2}$') THEN
                try_strptime(regexp_replace(trim(Date), '/(\d{2})$', '/' ||
                  CASE WHEN CAST(right(trim(Date), 2) AS INTEGER) < 50 THEN '20' ELSE '19' END || '\1'), '%d/%m/%Y')
         END AS ts
  FROM current_matches WHERE Date IS NOT NULL)
SELECT league_id, season, row_no, CAST(ts AS DATE) AS match_date, ingested_at,
       CAST(floor((epoch(ingested_at) - epoch(CAST(CAST(ts AS DATE) AS TIMESTAMP))) / 86400) AS INTEGER) AS delay_days
FROM d
WHERE ts IS NOT NULL
  AND floor((epoch(ingested_at) - epoch(CAST(CAST(ts AS DATE) AS TIMESTAMP))) / 86400) > 7
