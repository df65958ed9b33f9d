WITH spans AS (
    SELECT dataset, feed, started_at, coalesce(ended_at, 'infinity'::TIMESTAMPTZ) AS ended_at
    FROM consumer_runs
    WHERE ended_at IS NULL OR ended_at > started_at
), openings AS (
    SELECT DISTINCT dataset, feed, started_at AS busy_from
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans e
        WHERE e.dataset = s.dataset AND e.feed = s.feed AND e.started_at < s.started_at AND e.ended_at >= s.started_at
    )
), periods AS (
    SELECT s.dataset, s.feed, busy_from, nullif(max(ended_at), 'infinity'::TIMESTAMPTZ) AS busy_until, count(*) AS runs
    FROM spans s ASOF JOIN openings o ON s.dataset = o.dataset AND s.feed = o.feed AND s.started_at >= o.busy_from
    GROUP BY s.dataset, s.feed, busy_from
)
SELECT p.dataset, p.feed, busy_from, busy_until, runs, count(put_id) AS updates, min(logical_date) AS interval_start,
       max(logical_date) + INTERVAL 1 HOUR AS interval_end,
       (epoch_us(busy_until) - epoch_us(min(landed_at))) / 1e6 AS longest_wait_seconds
FROM periods p LEFT JOIN landed_files u
    ON u.dataset = p.dataset AND u.feed = p.feed AND landed_at > busy_from
    AND landed_at < coalesce(busy_until, 'infinity'::TIMESTAMPTZ)
GROUP BY p.dataset, p.feed, busy_from, busy_until, runs
