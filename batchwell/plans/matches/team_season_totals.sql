WITH counted AS (
    SELECT *, year(match_date - INTERVAL 6 MONTH)::INT AS season
    FROM match_scores
    WHERE match_date IS NOT NULL AND home_team <> away_team AND fthg IS NOT NULL AND ftag IS NOT NULL
    QUALIFY match_no = max(match_no) OVER (PARTITION BY match_date, home_team, away_team)
), sides AS (
    SELECT season, home_team AS team, fthg AS scored, ftag AS conceded FROM counted
    UNION ALL
    SELECT season, away_team, ftag, fthg FROM counted
)
SELECT season, team, count(*) AS played, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * wins + draws AS points
FROM sides
GROUP BY season, team
