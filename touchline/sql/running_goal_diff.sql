-- uses: week_block_state
SELECT league_id, season, row_no, HTGD, ATGD FROM week_block_state
