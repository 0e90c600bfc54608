"""Oracle SQL (DuckDB dialect) for the jobs over customers, used to test them."""

from tidemark.plans.logins_sql import FAIL_THEN_SUCCESS_SQL
from tidemark.plans.orders_sql import ORDER_STATUS_CTES

ORDER_STATUS_BY_CUSTOMER_SQL = ORDER_STATUS_CTES + """
SELECT customer_id, count(*) AS creates, count(*) FILTER (WHERE status = 'success') AS successes,
    count(*) FILTER (WHERE status = 'timeout') AS timeouts,
    (count(*) FILTER (WHERE status = 'success'))::DOUBLE / count(*) AS success_rate
FROM status LEFT JOIN placed_orders USING (order_id) GROUP BY customer_id
"""

TIMEOUT_REVENUE_DAILY_SQL = ORDER_STATUS_CTES + """
, firsts AS (SELECT * FROM status QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY create_ts, create_seq) = 1)
SELECT CAST(create_ts AS DATE) AS day, count(*) AS orders, count(*) FILTER (WHERE status = 'timeout') AS timeouts,
    coalesce(sum(amount_cents) FILTER (WHERE status = 'success'), 0)::BIGINT AS paid_cents,
    coalesce(sum(amount_cents) FILTER (WHERE status = 'timeout'), 0)::BIGINT AS lost_cents,
    count(*) FILTER (WHERE amount_cents IS NULL) AS unpriced
FROM firsts LEFT JOIN placed_orders USING (order_id) GROUP BY 1
"""

SLIDING_SALES_SQL = ORDER_STATUS_CTES + """
, firsts AS (SELECT * FROM status QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY create_ts, create_seq) = 1)
SELECT to_timestamp((floor(epoch(pay_ts) / 300)::BIGINT + r.k) * 300) AS window_end, count(*) AS sales,
    coalesce(sum(amount_cents), 0)::BIGINT AS total_cents, avg(amount_cents) AS mean_cents, max(amount_cents) AS max_cents
FROM firsts LEFT JOIN placed_orders USING (order_id), range(1, 13) AS r(k) WHERE status = 'success' GROUP BY 1
"""

TAKEOVER_ORDERS_SQL = "WITH guessed AS (" + FAIL_THEN_SUCCESS_SQL + """)
, logins AS (SELECT user_id, success_seq, success_ts, success_ip, count(*) AS fails FROM guessed GROUP BY ALL)
SELECT o.seq AS create_seq, o.order_id, customer_id, o.ts AS create_ts, amount_cents,
    success_seq AS login_seq, success_ts AS login_ts, success_ip AS login_ip, fails
FROM order_events o JOIN placed_orders USING (order_id) JOIN logins ON user_id = customer_id
WHERE event_type = 'create' AND o.ts >= success_ts AND o.ts < success_ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY success_ts DESC, success_seq DESC) = 1
"""
