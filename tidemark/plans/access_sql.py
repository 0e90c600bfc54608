"""Oracle SQL (DuckDB dialect) for the access-log jobs, used to test them."""

# Lines once each, their parse and the reject reason, as CTEs to build on.
ACCESS_PARSE_CTES = """
WITH lines AS (
    SELECT log_file, line_no, any_value(line) AS line, count(*) AS copies
    FROM access_lines GROUP BY log_file, line_no
), fields AS (
    SELECT *, string_split(line, ' ') AS f FROM lines
), typed AS (
    SELECT *, len(f) AS nf,
        CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(f[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') END AS ts
    FROM fields
), parsed AS (
    SELECT *,
        CASE WHEN line IS NULL THEN 'null' WHEN line = '' THEN 'empty' WHEN nf < 7 THEN 'fields'
             WHEN ts IS NULL THEN 'time' END AS reason
    FROM typed
), requests AS (
    SELECT log_file, line_no, f[1] AS ip, f[3] AS user_id, ts, f[6] AS method, f[7] AS url,
        CAST(epoch(ts) AS BIGINT) AS epoch_s
    FROM parsed WHERE reason IS NULL
)
"""

INGEST_ACCESS_LOG_SQL = ACCESS_PARSE_CTES + """
SELECT log_file, line_no, ip, user_id, ts, method, url FROM requests
"""

ACCESS_LOG_REJECTS_SQL = ACCESS_PARSE_CTES + """
SELECT log_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

VALIDATE_ACCESS_LOG_SQL = ACCESS_PARSE_CTES + """
, scanned AS (
    SELECT log_file, epoch_s,
        max(epoch_s) OVER (PARTITION BY log_file ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM requests
), late AS (
    SELECT log_file, count(*) AS out_of_order FROM scanned WHERE epoch_s < m GROUP BY log_file
)
SELECT p.log_file, count(*) AS lines, sum(copies) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
    min(ts) FILTER (WHERE reason IS NULL) AS first_ts,
    max(ts) FILTER (WHERE reason IS NULL) AS last_ts,
    coalesce(any_value(l.out_of_order), 0) AS out_of_order
FROM parsed p LEFT JOIN late l USING (log_file)
GROUP BY p.log_file
"""

# Requests fanned out to the 120 ten-minute windows, ending every five seconds, that hold them.
_REQUEST_WINDOWS = """
, request_windows AS (
    SELECT q.*, to_timestamp((floor(epoch_s / 5)::BIGINT + k) * 5) AS window_end
    FROM requests q, range(1, 121) AS r(k)
)
"""

SLIDING_URL_COUNTS_SQL = ACCESS_PARSE_CTES + _REQUEST_WINDOWS + """
SELECT window_end, url, count(*) AS cnt FROM request_windows GROUP BY window_end, url
"""

_TOP_URLS_RANKED = _REQUEST_WINDOWS + """
, counts AS (SELECT window_end, url, count(*) AS cnt FROM request_windows GROUP BY window_end, url)
, ranked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM counts
    ) WHERE rank <= 5
)
"""

TOP_URLS_SQL = ACCESS_PARSE_CTES + _TOP_URLS_RANKED + """
SELECT window_end, rank, url, cnt FROM ranked
"""

TOP_URLS_REPORT_SQL = ACCESS_PARSE_CTES + _TOP_URLS_RANKED + """
SELECT window_end,
    repeat('=', 36) || chr(10) || ' 时间: ' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('No' || rank || ': URL=' || url || ' 流量=' || cnt || chr(10), '' ORDER BY rank)
    || repeat('=', 36) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

URL_RANK_HISTORY_SQL = ACCESS_PARSE_CTES + _TOP_URLS_RANKED + """
SELECT url, count(DISTINCT window_end) AS windows, min(rank) AS best_rank,
    min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt) AS peak_cnt
FROM ranked GROUP BY url
"""

TOP_PATHS_SQL = ACCESS_PARSE_CTES + _REQUEST_WINDOWS + """
, counts AS (
    SELECT window_end, split_part(url, '?', 1) AS path, count(*) AS cnt FROM request_windows GROUP BY 1, 2
)
SELECT window_end, rank, path, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, path) AS rank FROM counts
) WHERE rank <= 5
"""

TOP_CLIENT_IPS_SQL = ACCESS_PARSE_CTES + """
, counts AS (
    SELECT to_timestamp(floor(epoch_s / 3600)::BIGINT * 3600) AS hour_start, ip, count(*) AS cnt
    FROM requests GROUP BY 1, 2
)
SELECT hour_start, rank, ip, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, ip) AS rank FROM counts
) WHERE rank <= 10
"""

REQUESTS_PER_MINUTE_SQL = ACCESS_PARSE_CTES + """
SELECT to_timestamp(floor(epoch_s / 60)::BIGINT * 60) AS minute_start, method, count(*) AS cnt
FROM requests GROUP BY 1, 2
"""
