-- uses: team_fixtures
SELECT team, count(date) AS games, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
       CAST(sum(shots_for) AS BIGINT) AS shots_for, CAST(sum(shots_against) AS BIGINT) AS shots_against,
       CAST(sum(on_target_for) AS BIGINT) AS on_target_for,
       CAST(sum(on_target_against) AS BIGINT) AS on_target_against
FROM team_fixtures GROUP BY team
