SELECT poll_id, sensor_id, http_status, coalesce(http_status BETWEEN 200 AND 208, false) AS is_done,
       CASE WHEN is_done THEN body END AS payload
FROM status_polls
