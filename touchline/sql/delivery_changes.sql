-- Matches that differ between consecutive feed deliveries of a league-season.
WITH files AS (
  SELECT file_id, lag(file_id) OVER w AS previous_file_id
  FROM season_files WHERE kind = 'feed'
  WINDOW w AS (PARTITION BY league_id, substr(file_name, 1, 4) ORDER BY delivered_at, file_id)),
records AS (
  SELECT DISTINCT ON (file_id, home, away) *
  FROM (SELECT *, lower(trim(HomeTeam)) AS home, lower(trim(AwayTeam)) AS away FROM match_results)
  ORDER BY file_id, home, away, row_no DESC),
newer AS (SELECT r.*, f.previous_file_id FROM records r JOIN files f USING (file_id) WHERE f.previous_file_id IS NOT NULL),
older AS (SELECT r.* REPLACE (f.file_id AS file_id), f.previous_file_id FROM records r JOIN files f ON r.file_id = f.previous_file_id),
pairs AS (
  SELECT coalesce(n.file_id, o.file_id) AS file_id, coalesce(n.home, o.home) AS home, coalesce(n.away, o.away) AS away,
         coalesce(n.previous_file_id, o.previous_file_id) AS previous_file_id,
         o.row_no AS old_row_no, n.row_no AS new_row_no,
         CASE WHEN o.row_no IS NULL OR n.row_no IS NULL THEN [] ELSE list_filter([
           CASE WHEN o."AC" IS DISTINCT FROM n."AC" THEN 'AC' END, CASE WHEN o."AF" IS DISTINCT FROM n."AF" THEN 'AF' END,
           CASE WHEN o."AR" IS DISTINCT FROM n."AR" THEN 'AR' END, CASE WHEN o."AS" IS DISTINCT FROM n."AS" THEN 'AS' END,
           CASE WHEN o."AST" IS DISTINCT FROM n."AST" THEN 'AST' END, CASE WHEN o."AY" IS DISTINCT FROM n."AY" THEN 'AY' END,
           CASE WHEN o."Country" IS DISTINCT FROM n."Country" THEN 'Country' END, CASE WHEN o."Date" IS DISTINCT FROM n."Date" THEN 'Date' END,
           CASE WHEN o."Div" IS DISTINCT FROM n."Div" THEN 'Div' END, CASE WHEN o."FTAG" IS DISTINCT FROM n."FTAG" THEN 'FTAG' END,
           CASE WHEN o."FTHG" IS DISTINCT FROM n."FTHG" THEN 'FTHG' END, CASE WHEN o."FTR" IS DISTINCT FROM n."FTR" THEN 'FTR' END,
           CASE WHEN o."HC" IS DISTINCT FROM n."HC" THEN 'HC' END, CASE WHEN o."HF" IS DISTINCT FROM n."HF" THEN 'HF' END,
           CASE WHEN o."HR" IS DISTINCT FROM n."HR" THEN 'HR' END, CASE WHEN o."HS" IS DISTINCT FROM n."HS" THEN 'HS' END,
           CASE WHEN o."HST" IS DISTINCT FROM n."HST" THEN 'HST' END, CASE WHEN o."HTAG" IS DISTINCT FROM n."HTAG" THEN 'HTAG' END,
           CASE WHEN o."HTHG" IS DISTINCT FROM n."HTHG" THEN 'HTHG' END, CASE WHEN o."HTR" IS DISTINCT FROM n."HTR" THEN 'HTR' END,
           CASE WHEN o."HY" IS DISTINCT FROM n."HY" THEN 'HY' END, CASE WHEN o."Referee" IS DISTINCT FROM n."Referee" THEN 'Referee' END,
           CASE WHEN o."Time" IS DISTINCT FROM n."Time" THEN 'Time' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM newer n FULL JOIN older o ON n.file_id = o.file_id AND n.home = o.home AND n.away = o.away)
SELECT file_id, home, away, previous_file_id,
       CASE WHEN old_row_no IS NULL THEN 'added' WHEN new_row_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       changed_columns, old_row_no, new_row_no
FROM pairs
WHERE old_row_no IS NULL OR new_row_no IS NULL OR len(changed_columns) > 0
