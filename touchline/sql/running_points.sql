-- uses: week_block_state
SELECT league_id, season, row_no, HTP, ATP FROM week_block_state
