"""Access-log jobs against their oracle SQL, on a small scale and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import access as A
from tidemark.plans import access_sql as S

CASES = {
    "ingest_access_log": S.INGEST_ACCESS_LOG_SQL,
    "access_log_rejects": S.ACCESS_LOG_REJECTS_SQL,
    "validate_access_log": S.VALIDATE_ACCESS_LOG_SQL,
    "sliding_url_counts": S.SLIDING_URL_COUNTS_SQL,
    "top_urls": S.TOP_URLS_SQL,
    "top_urls_report": S.TOP_URLS_REPORT_SQL,
    "url_rank_history": S.URL_RANK_HISTORY_SQL,
    "top_paths": S.TOP_PATHS_SQL,
    "top_client_ips": S.TOP_CLIENT_IPS_SQL,
    "requests_per_minute": S.REQUESTS_PER_MINUTE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(A, name)(spark, data_dir)
    assert_same(df, data_dir, CASES[name])
