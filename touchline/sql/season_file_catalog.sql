SELECT f.file_id, f.league_id, l.div_code, substr(f.file_name, 1, 4) AS season, f.kind,
       f.delivered_at,
       CAST(row_number() OVER w AS INTEGER) AS version,
       row_number() OVER w = count(*) OVER (PARTITION BY f.league_id, substr(f.file_name, 1, 4)) AS is_latest
FROM season_files f LEFT JOIN leagues l USING (league_id)
WINDOW w AS (PARTITION BY f.league_id, substr(f.file_name, 1, 4) ORDER BY f.delivered_at, f.file_id)
