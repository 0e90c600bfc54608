"""Oracle SQL (DuckDB dialect) for the login jobs, used to test them.

These use whole-key window functions, a different formulation from the
bucketed Spark operators they check.
"""

_EVENTS = """
WITH e AS (SELECT *, epoch_us(ts) AS us FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
"""

_PAIRS = _EVENTS + """
, n AS (
    SELECT *, lead(seq) OVER w AS nseq, lead(ip) OVER w AS nip, lead(ts) OVER w AS nts,
        lead(event_type) OVER w AS ntype, lead(us) OVER w AS nus
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), pairs AS (
    SELECT seq AS first_seq, nseq AS second_seq, user_id, ip AS first_ip, nip AS second_ip,
        ts AS first_ts, nts AS second_ts, ntype AS event_type
    FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nus - us < 2000000
)
"""

LOGIN_PAIRS_SQL = _PAIRS + """
SELECT * FROM pairs
"""

LOGIN_PAIRS_BY_IP_SQL = """
WITH e AS (SELECT *, epoch_us(ts) AS us FROM login_events WHERE ip IS NOT NULL AND ts IS NOT NULL)
, n AS (
    SELECT *, lead(seq) OVER w AS nseq, lead(user_id) OVER w AS nuser, lead(ts) OVER w AS nts,
        lead(event_type) OVER w AS ntype, lead(us) OVER w AS nus
    FROM e WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
)
SELECT seq AS first_seq, nseq AS second_seq, ip, user_id AS first_user_id, nuser AS second_user_id,
    ts AS first_ts, nts AS second_ts
FROM n WHERE event_type = 'fail' AND ntype = 'fail' AND nus - us < 2000000
"""


def _bursts_sql(key: str, other: str) -> str:
    return f"""
WITH f AS (
    SELECT *, epoch_us(ts) AS us FROM login_events
    WHERE {key} IS NOT NULL AND ts IS NOT NULL AND event_type = 'fail'
), flushed AS (
    SELECT *, min(us) OVER (PARTITION BY {key} ORDER BY us RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW) + 2000000 AS flush
    FROM f
), numbered AS (
    SELECT *, count(*) OVER (PARTITION BY {key}, flush) AS fails,
        row_number() OVER (PARTITION BY {key}, flush ORDER BY ts, seq) AS r
    FROM flushed
)
SELECT seq, {key}, ts, {other}, fails FROM numbered WHERE r = 1 AND fails >= 2
"""


LOGIN_BURSTS_SQL = _bursts_sql("user_id", "ip")

LOGIN_BURSTS_BY_IP_SQL = _bursts_sql("ip", "user_id")

FAIL_THEN_SUCCESS_SQL = _EVENTS + """
, n AS (
    SELECT *, first_value(CASE WHEN event_type = 'success' THEN seq END IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS sseq
    FROM e
)
SELECT n.seq AS fail_seq, n.user_id, n.ts AS fail_ts, n.ip AS fail_ip,
    s.seq AS success_seq, s.ts AS success_ts, s.ip AS success_ip
FROM n JOIN e s ON s.seq = n.sseq
WHERE n.event_type = 'fail' AND s.us - n.us < 60000000
"""

TOP_FAILING_USERS_SQL = """
WITH f AS (
    SELECT user_id, CAST(epoch(ts) AS BIGINT) AS s FROM login_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type = 'fail'
), w AS (
    SELECT to_timestamp((floor(s / 300)::BIGINT + k) * 300) AS window_end, user_id FROM f, range(1, 13) AS r(k)
), counts AS (
    SELECT window_end, user_id, count(*) AS fails FROM w GROUP BY 1, 2
)
SELECT window_end, rank, user_id, fails FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY fails DESC, user_id) AS rank FROM counts
) WHERE rank <= 3
"""

LOGIN_FAIL_RUNS_SQL = _EVENTS + """
, p AS (
    SELECT *, lag(event_type) OVER w AS ptype, lag(us) OVER w AS pus
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), m AS (
    SELECT *, coalesce(event_type = 'fail', false) AS member,
        coalesce(event_type = 'fail' AND ptype = 'fail' AND us - pus < 2000000, false) AS cont
    FROM p
), i AS (
    SELECT *, sum(CASE WHEN cont THEN 0 ELSE 1 END) OVER (
        PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS grp
    FROM m
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, user_id, last(seq ORDER BY ts, seq) AS last_seq,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS fails
FROM i WHERE member GROUP BY user_id, grp HAVING count(*) >= 3
"""

SHARED_ATTACK_IPS_SQL = _PAIRS + """
SELECT second_ip AS ip, count(DISTINCT user_id) AS users, count(*) AS pairs,
    min(second_ts) AS first_ts, max(second_ts) AS last_ts
FROM pairs WHERE second_ip IS NOT NULL GROUP BY second_ip HAVING count(DISTINCT user_id) >= 2
"""

HOURLY_LOGIN_OUTCOMES_SQL = """
SELECT to_timestamp(floor(epoch(ts) / 3600)::BIGINT * 3600) AS hour_start, count(*) AS attempts,
    count(*) FILTER (WHERE event_type = 'fail') AS fails,
    count(*) FILTER (WHERE event_type = 'success') AS successes,
    count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('fail', 'success')) AS other
FROM login_events WHERE ts IS NOT NULL GROUP BY 1
"""

LOGIN_EVENT_AUDIT_SQL = """
SELECT event_type, count(*) AS rows,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE ip IS NULL) AS null_ip,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    coalesce(event_type IN ('fail', 'success'), false) AS known
FROM login_events GROUP BY event_type
"""
