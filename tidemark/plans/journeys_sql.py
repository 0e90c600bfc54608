"""Oracle SQL (DuckDB dialect) for the visitor jobs, used to test them."""

from tidemark.plans.behavior_sql import BEHAVIOR_PARSE_CTES, HOT_ITEMS_AS_ARRIVED_SQL, HOT_ITEMS_SQL

USER_SESSIONS_SQL = BEHAVIOR_PARSE_CTES + """
, gaps AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap FROM accepted)
, visits AS (SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (
    PARTITION BY user_id ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
    count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM visits GROUP BY user_id, visit
"""

NEXT_ITEMS_SQL = BEHAVIOR_PARSE_CTES + """
, steps AS (SELECT item_id, epoch_s, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s
    FROM views WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, feed_part, log_offset))
, counts AS (SELECT item_id, next_item_id, count(*) AS cnt FROM steps
    WHERE next_item_id <> item_id AND next_s - epoch_s <= 1800 GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id))::INTEGER AS rank, next_item_id, cnt
FROM counts QUALIFY rank <= 10
"""

PURCHASE_JOURNEYS_SQL = BEHAVIOR_PARSE_CTES + """
, known AS (SELECT * FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy'))
, buys AS (SELECT *, lag((epoch_s, feed_part, log_offset)) OVER (
    PARTITION BY user_id, item_id ORDER BY epoch_s, feed_part, log_offset) AS previous FROM known WHERE behavior = 'buy')
SELECT b.feed_part, b.log_offset, b.user_id, b.item_id, b.ts AS bought_ts,
    count(*) FILTER (WHERE k.behavior = 'pv') AS views, count(*) FILTER (WHERE k.behavior = 'cart') AS carts,
    count(*) FILTER (WHERE k.behavior = 'fav') AS favs, min(k.ts) AS first_ts, b.epoch_s - min(k.epoch_s) AS seconds_to_buy
FROM buys b LEFT JOIN known k ON k.user_id = b.user_id AND k.item_id = b.item_id AND k.behavior <> 'buy'
    AND (k.epoch_s, k.feed_part, k.log_offset) < (b.epoch_s, b.feed_part, b.log_offset)
    AND (b.previous IS NULL OR (k.epoch_s, k.feed_part, k.log_offset) > b.previous)
GROUP BY b.feed_part, b.log_offset, b.user_id, b.item_id, b.ts, b.epoch_s
"""

SLIDING_VISITORS_SQL = BEHAVIOR_PARSE_CTES + """
, ends AS (SELECT user_id, unnest(range(epoch_s // 300 + 1, epoch_s // 300 + 13)) * 300 AS window_s FROM views)
SELECT to_timestamp(window_s) AS window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors FROM ends GROUP BY window_s
"""

HOT_ITEMS_CORRECTIONS_SQL = "WITH published AS (" + HOT_ITEMS_AS_ARRIVED_SQL + "), corrected AS (" + HOT_ITEMS_SQL + """)
SELECT window_end, rank, p.item_id AS published_item_id, p.cnt AS published_cnt, c.item_id AS corrected_item_id, c.cnt AS corrected_cnt
FROM published p FULL JOIN corrected c USING (window_end, rank)
WHERE p.item_id IS DISTINCT FROM c.item_id OR p.cnt IS DISTINCT FROM c.cnt
"""
