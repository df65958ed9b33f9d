SELECT * FROM status_polls WHERE http_status IN (429, 500, 502, 503) OR http_status IS NULL
