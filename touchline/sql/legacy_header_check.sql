WITH raw AS (
  SELECT l.file_id, f.league_id, f.file_name,
         CASE WHEN ends_with(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS t
  FROM legacy_lines l JOIN season_files f USING (file_id)
  WHERE f.kind = 'csv' AND l.line_no = 0),
h AS (
  SELECT file_id, league_id, file_name,
         CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS header
  FROM raw),
firsts AS (
  SELECT league_id, header AS first_header FROM h
  QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY file_name, file_id) = 1)
SELECT h.file_id, h.league_id, string_split(h.header, ',') AS fields,
       list_sort(list_distinct(string_split(h.header, ',')))
         = list_sort(list_distinct(string_split(firsts.first_header, ','))) AS same_names
FROM h JOIN firsts USING (league_id)
WHERE h.header <> firsts.first_header
