SELECT match_no AS fixture_id, home_team AS host, away_team AS guest, match_date::DATE AS played_on FROM match_scores
