SELECT match_no, match_date, home_team AS winner, away_team AS loser, fthg AS winner_goals, ftag AS loser_goals,
       TIMESTAMPTZ '2024-03-10 12:00:00+00' AS logical_date
FROM match_scores
WHERE ftr = 'H'
