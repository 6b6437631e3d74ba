-- uses: week_block_state
SELECT league_id, season, row_no, HM1, AM1, HM2, AM2, HM3, AM3 FROM week_block_state
