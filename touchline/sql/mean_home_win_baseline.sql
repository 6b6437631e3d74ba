-- uses: home_win_baseline
SELECT count(*) AS n_seasons, avg(accuracy) AS mean_accuracy FROM home_win_baseline
