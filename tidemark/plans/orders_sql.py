"""Oracle SQL (DuckDB dialect) for the order jobs, used to test them."""

# Per creation, the first later exactly-'pay' event of the order, over whole orders.
ORDER_STATUS_CTES = """
WITH e AS (SELECT *, epoch_us(ts) AS us FROM order_events WHERE ts IS NOT NULL)
, n AS (
    SELECT *, first_value(CASE WHEN event_type = 'pay' THEN seq END IGNORE NULLS) OVER (
        PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pseq
    FROM e
), status AS (
    SELECT n.seq AS create_seq, n.order_id, n.ts AS create_ts,
        CASE WHEN p.us - n.us < 900000000 THEN 'success' ELSE 'timeout' END AS status,
        CASE WHEN p.us - n.us < 900000000 THEN p.seq END AS pay_seq,
        CASE WHEN p.us - n.us < 900000000 THEN p.ts END AS pay_ts,
        n.ts + INTERVAL 15 MINUTE AS deadline
    FROM n LEFT JOIN e p ON p.seq = n.pseq
    WHERE n.event_type = 'create'
)
"""

ORDER_STATUS_SQL = ORDER_STATUS_CTES + """
SELECT * FROM status
"""

ORDER_TIMEOUTS_SQL = ORDER_STATUS_CTES + """
SELECT create_seq, order_id, create_ts, deadline FROM status WHERE status = 'timeout'
"""

ORPHAN_PAYMENTS_SQL = """
WITH e AS (SELECT * FROM order_events WHERE ts IS NOT NULL)
, c AS (
    SELECT *, count(*) FILTER (WHERE event_type = 'create') OVER (
        PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS creates_before,
        count(*) FILTER (WHERE event_type = 'create') OVER (PARTITION BY order_id) AS creates
    FROM e
)
SELECT seq, order_id, ts, creates > 0 AS has_create FROM c
WHERE event_type = 'pay' AND coalesce(creates_before, 0) = 0
"""

REPEATED_PAYMENTS_SQL = """
WITH e AS (SELECT * FROM order_events WHERE ts IS NOT NULL)
, c AS (
    SELECT *, count(*) FILTER (WHERE event_type = 'create') OVER (
        PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS creates_before
    FROM e
)
SELECT order_id, count(*) AS pays, min(ts) AS first_pay_ts, max(ts) AS last_pay_ts
FROM c WHERE event_type = 'pay' AND creates_before > 0 GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_OUTCOMES_HOURLY_SQL = ORDER_STATUS_CTES + """
SELECT to_timestamp(floor(epoch(create_ts) / 3600)::BIGINT * 3600) AS hour_start, count(*) AS creates,
    count(*) FILTER (WHERE status = 'success') AS successes,
    count(*) FILTER (WHERE status = 'timeout') AS timeouts,
    (count(*) FILTER (WHERE status = 'success'))::DOUBLE / count(*) AS success_rate
FROM status GROUP BY 1
"""

PAY_LATENCY_DAILY_SQL = ORDER_STATUS_CTES + """
, lat AS (
    SELECT CAST(create_ts AT TIME ZONE 'UTC' AS DATE) AS day, (epoch_us(pay_ts) - epoch_us(create_ts)) / 1e6 AS latency
    FROM status WHERE status = 'success'
)
SELECT day, count(*) AS paid, min(latency) AS min_s, avg(latency) AS mean_s,
    quantile_cont(latency, 0.5) AS median_s, max(latency) AS max_s
FROM lat GROUP BY day
"""

ORDER_EVENT_AUDIT_SQL = """
SELECT event_type, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(DISTINCT order_id) AS orders,
    coalesce(event_type IN ('create', 'pay', 'modify', 'cancel'), false) AS known
FROM order_events GROUP BY event_type
"""

ORDER_LIFECYCLE_SQL = ORDER_STATUS_CTES + """
, per_order AS (
    SELECT order_id, count(*) AS events,
        min(ts) FILTER (WHERE event_type = 'create') AS first_create_ts,
        min(ts) FILTER (WHERE event_type = 'pay') AS first_pay_ts,
        count(*) FILTER (WHERE event_type = 'modify') AS modifies,
        count(*) FILTER (WHERE event_type = 'cancel') AS cancels
    FROM e GROUP BY order_id
), outcome AS (
    SELECT order_id, first(status ORDER BY create_ts, create_seq) AS outcome FROM status GROUP BY order_id
)
SELECT p.*, o.outcome FROM per_order p LEFT JOIN outcome o USING (order_id)
"""
