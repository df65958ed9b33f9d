SELECT * FROM rating_history WHERE num_ratings IS DISTINCT FROM 0
