"""Oracle SQL (DuckDB dialect) for the behaviour-feed jobs, used to test them.

Each constant is a complete query over the raw table ``behavior_feed`` and
states what its job returns in a different formulation from the Spark plan:
per-record windows instead of panes, plain window functions over whole keys.
"""

# Records once each, their parse and the reject reason, as CTEs to build on.
BEHAVIOR_PARSE_CTES = """
WITH records AS (
    SELECT feed_part, log_offset, any_value(arrived) AS arrived, any_value(line) AS line, count(*) AS copies
    FROM behavior_feed GROUP BY feed_part, log_offset
), fields AS (
    SELECT *, string_split(line, ',') AS f FROM records
), typed AS (
    SELECT feed_part, log_offset, arrived, line, copies, len(f) AS nf, f[4] AS behavior,
        CASE WHEN regexp_full_match(f[1], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(f[3], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END AS category_id,
        CASE WHEN regexp_full_match(f[5], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[5], ' ') AS BIGINT) END AS epoch_raw
    FROM fields
), parsed AS (
    SELECT *,
        CASE WHEN line IS NULL THEN 'null' WHEN line = '' THEN 'empty' WHEN nf < 5 THEN 'fields'
             WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id'
             WHEN category_id IS NULL THEN 'category_id'
             WHEN epoch_raw IS NULL OR epoch_raw NOT BETWEEN -62135596800 AND 253402300799 THEN 'ts' END AS reason,
        CASE WHEN epoch_raw BETWEEN -62135596800 AND 253402300799 THEN epoch_raw END AS epoch_s
    FROM typed
), accepted AS (
    SELECT feed_part, log_offset, arrived, user_id, item_id, category_id, behavior,
           to_timestamp(epoch_s) AS ts, epoch_s
    FROM parsed WHERE reason IS NULL
), views AS (
    SELECT * FROM accepted WHERE behavior = 'pv'
)
"""

INGEST_BEHAVIOR_SQL = BEHAVIOR_PARSE_CTES + """
SELECT feed_part, log_offset, user_id, item_id, category_id, behavior, ts FROM accepted
"""

BEHAVIOR_REJECTS_SQL = BEHAVIOR_PARSE_CTES + """
SELECT feed_part, log_offset, line, reason FROM parsed WHERE reason IS NOT NULL
"""

PUBLISH_BEHAVIOR_TOPIC_SQL = BEHAVIOR_PARSE_CTES + """
SELECT 'hotitems' AS topic, line AS value FROM records WHERE line IS NOT NULL
"""

LATE_BEHAVIOR_RECORDS_SQL = BEHAVIOR_PARSE_CTES + """
, scanned AS (
    SELECT feed_part, log_offset, ts, epoch_s,
        max(epoch_s) OVER (PARTITION BY feed_part ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM accepted
)
SELECT feed_part, log_offset, ts, m - epoch_s AS lateness_s FROM scanned WHERE epoch_s < m
"""

VALIDATE_BEHAVIOR_FEED_SQL = BEHAVIOR_PARSE_CTES + """
, scanned AS (
    SELECT feed_part, epoch_s,
        max(epoch_s) OVER (PARTITION BY feed_part ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM accepted
), late AS (
    SELECT feed_part, count(*) AS late_records FROM scanned WHERE epoch_s < m GROUP BY feed_part
), per_part AS (
    SELECT feed_part, count(*) AS records, sum(copies) - count(*) AS repeated_rows,
        min(log_offset) AS min_offset, max(log_offset) AS max_offset,
        count(*) FILTER (WHERE reason IS NULL) AS accepted,
        count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
    FROM parsed GROUP BY feed_part
), arrivals AS (
    SELECT feed_part, min(arrived) AS first_arrived, max(arrived) AS last_arrived FROM behavior_feed GROUP BY feed_part
)
SELECT p.feed_part, records, repeated_rows, min_offset, max_offset,
    max_offset - min_offset + 1 - records AS missing_offsets, accepted, rejected,
    first_arrived, last_arrived, coalesce(late_records, 0) AS late_records
FROM per_part p JOIN arrivals a USING (feed_part) LEFT JOIN late l USING (feed_part)
"""

LAND_BEHAVIOR_BY_DAY_SQL = BEHAVIOR_PARSE_CTES + """
SELECT feed_part, log_offset, user_id, item_id, category_id, behavior, ts,
    CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM accepted
"""

# Page views fanned out to the twelve one-hour windows, ending every five minutes, that hold them.
_VIEW_WINDOWS = """
, view_windows AS (
    SELECT v.*, to_timestamp((floor(epoch_s / 300)::BIGINT + k) * 300) AS window_end
    FROM views v, range(1, 13) AS r(k)
)
"""

SLIDING_ITEM_COUNTS_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
SELECT window_end, item_id, count(*) AS cnt FROM view_windows GROUP BY window_end, item_id
"""

HOT_ITEMS_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
, counts AS (SELECT window_end, item_id, count(*) AS cnt FROM view_windows GROUP BY window_end, item_id)
SELECT window_end, rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 3
"""

HOT_ITEMS_REPORT_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
, counts AS (SELECT window_end, item_id, count(*) AS cnt FROM view_windows GROUP BY window_end, item_id)
, ranked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM counts
    ) WHERE rank <= 3
)
SELECT window_end,
    repeat('=', 36) || chr(10) || '时间: ' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('No' || rank || ': 商品ID=' || item_id || ' 游览量=' || cnt || chr(10), '' ORDER BY rank)
    || repeat('=', 35) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

HOT_CATEGORIES_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
, counts AS (SELECT window_end, category_id, count(*) AS cnt FROM view_windows GROUP BY window_end, category_id)
SELECT window_end, rank, category_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rank FROM counts
) WHERE rank <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
, counts AS (
    SELECT window_end, category_id, item_id, count(*) AS cnt FROM view_windows GROUP BY window_end, category_id, item_id
)
SELECT window_end, category_id, rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 3
"""

HOT_ITEMS_BY_BEHAVIOR_SQL = BEHAVIOR_PARSE_CTES + """
, known AS (SELECT * FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy'))
, windows AS (
    SELECT k.*, to_timestamp((floor(epoch_s / 300)::BIGINT + r.k) * 300) AS window_end
    FROM known k, range(1, 13) AS r(k)
)
, counts AS (
    SELECT window_end, behavior, item_id, count(*) AS cnt FROM windows GROUP BY window_end, behavior, item_id
)
SELECT window_end, behavior, rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end, behavior ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 3
"""

ITEM_RANK_HISTORY_SQL = BEHAVIOR_PARSE_CTES + _VIEW_WINDOWS + """
, counts AS (SELECT window_end, item_id, count(*) AS cnt FROM view_windows GROUP BY window_end, item_id)
, ranked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM counts
    ) WHERE rank <= 3
)
SELECT item_id, count(DISTINCT window_end) AS windows, min(rank) AS best_rank,
    min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt) AS peak_cnt
FROM ranked GROUP BY item_id
"""

HOURLY_PAGE_VIEWS_SQL = BEHAVIOR_PARSE_CTES + """
SELECT to_timestamp(floor(epoch_s / 3600)::BIGINT * 3600) AS hour_start, count(*) AS page_views
FROM views GROUP BY 1
"""

HOURLY_VISITORS_SQL = BEHAVIOR_PARSE_CTES + """
SELECT to_timestamp(floor(epoch_s / 3600)::BIGINT * 3600) AS hour_start, count(*) AS page_views,
    count(DISTINCT user_id) AS visitors
FROM views GROUP BY 1
"""

DAILY_TOP_ITEMS_SQL = BEHAVIOR_PARSE_CTES + """
, counts AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
        item_id, count(*) AS cnt
    FROM views GROUP BY 1, 2
)
SELECT day, rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 10
"""

TOP_ITEMS_OVERALL_SQL = BEHAVIOR_PARSE_CTES + """
, counts AS (SELECT item_id, count(*) AS cnt FROM views GROUP BY item_id)
SELECT rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 10
"""

BEHAVIOR_FUNNEL_DAILY_SQL = BEHAVIOR_PARSE_CTES + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, item_id,
    count(*) FILTER (WHERE behavior = 'pv') AS pv,
    count(*) FILTER (WHERE behavior = 'cart') AS cart,
    count(*) FILTER (WHERE behavior = 'fav') AS fav,
    count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM accepted WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
"""

BEHAVIOR_MIX_HOURLY_SQL = BEHAVIOR_PARSE_CTES + """
SELECT to_timestamp(floor(epoch_s / 3600)::BIGINT * 3600) AS hour_start, behavior, count(*) AS cnt
FROM accepted GROUP BY 1, 2
"""

HOT_ITEMS_AS_ARRIVED_SQL = BEHAVIOR_PARSE_CTES + """
, seen AS (
    SELECT *, max(epoch_s) OVER (ORDER BY arrived, feed_part, log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM accepted
), windows AS (
    SELECT s.item_id, (floor(s.epoch_s / 300)::BIGINT + r.k) * 300 AS end_s, s.m
    FROM seen s, range(1, 13) AS r(k) WHERE s.behavior = 'pv'
), counts AS (
    SELECT to_timestamp(end_s) AS window_end, item_id, count(*) AS cnt
    FROM windows WHERE m IS NULL OR end_s > m GROUP BY 1, 2
)
SELECT window_end, rank, item_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM counts
) WHERE rank <= 3
"""

LATE_PAGE_VIEWS_SQL = BEHAVIOR_PARSE_CTES + """
, seen AS (
    SELECT *, max(epoch_s) OVER (ORDER BY arrived, feed_part, log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM accepted
), windows AS (
    SELECT s.*, (floor(s.epoch_s / 300)::BIGINT + r.k) * 300 AS end_s
    FROM seen s, range(1, 13) AS r(k) WHERE s.behavior = 'pv'
)
SELECT feed_part, log_offset, arrived, item_id, to_timestamp(epoch_s) AS ts, count(*)::INTEGER AS windows_missed
FROM windows WHERE end_s <= m GROUP BY ALL
"""
