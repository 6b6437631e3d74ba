-- uses: complete_seasons, week_block_state
SELECT s.league_id, s.season, s.row_no,
       CASE WHEN s.FTR = 'H' THEN 1 ELSE 0 END AS label,
       CAST(s.HTGD AS DOUBLE) / s.mw AS HTGD, CAST(s.ATGD AS DOUBLE) / s.mw AS ATGD,
       CAST(s.HTP AS DOUBLE) / s.mw AS HTP, CAST(s.ATP AS DOUBLE) / s.mw AS ATP,
       s.HM1, s.AM1, s.HM2, s.AM2, s.HM3, s.AM3
FROM week_block_state s
JOIN (SELECT DISTINCT league_id, season FROM complete_seasons) c USING (league_id, season)
WHERE s.mw > 3
