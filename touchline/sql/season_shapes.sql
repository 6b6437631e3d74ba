-- uses: current_matches
WITH shapes AS (
  SELECT c.league_id, c.season, count(*) AS n_rows,
         CAST(len(string_split(any_value(f.header), ',')) AS INTEGER) AS n_columns
  FROM current_matches c JOIN season_files f USING (file_id)
  GROUP BY c.league_id, c.season)
SELECT league_id, season, n_rows, n_columns,
       coalesce(n_columns = (SELECT max(n_columns) FROM shapes), false) AS is_widest
FROM shapes
