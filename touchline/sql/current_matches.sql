-- The latest feed file of every league-season, replayed records once.
SELECT DISTINCT ON (m.file_id, m.row_no)
       f.league_id, f.season, m.file_id, m.row_no, m.Country, m.Div, m.Date, m.Time,
       m.HomeTeam, m.AwayTeam, m.FTHG, m.FTAG, m.FTR, m.HTHG, m.HTAG, m.HTR, m.Referee,
       m.HS, m."AS", m.HST, m.AST, m.HF, m.AF, m.HC, m.AC, m.HY, m.AY, m.HR, m.AR,
       m.ingested_at
FROM match_results m
JOIN (SELECT file_id, league_id, season
      FROM (SELECT file_id, league_id, substr(file_name, 1, 4) AS season,
                   row_number() OVER (PARTITION BY league_id, substr(file_name, 1, 4)
                                      ORDER BY delivered_at DESC, file_id DESC) AS rn
            FROM season_files WHERE kind = 'feed')
      WHERE rn = 1) f USING (file_id)
