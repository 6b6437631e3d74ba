-- uses: current_matches
SELECT league_id, season, HomeTeam, AwayTeam, count(*) AS n, list_sort(list(row_no)) AS row_nos
FROM current_matches GROUP BY league_id, season, HomeTeam, AwayTeam HAVING count(*) > 1
