"""Login and order jobs against their oracle SQL, on a small scale and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import logins as L
from tidemark.plans import logins_sql as LS
from tidemark.plans import orders as O
from tidemark.plans import orders_sql as OS

CASES = {
    "login_bursts": (L, LS.LOGIN_BURSTS_SQL),
    "login_bursts_by_ip": (L, LS.LOGIN_BURSTS_BY_IP_SQL),
    "login_pairs": (L, LS.LOGIN_PAIRS_SQL),
    "login_pairs_by_ip": (L, LS.LOGIN_PAIRS_BY_IP_SQL),
    "fail_then_success": (L, LS.FAIL_THEN_SUCCESS_SQL),
    "top_failing_users": (L, LS.TOP_FAILING_USERS_SQL),
    "login_fail_runs": (L, LS.LOGIN_FAIL_RUNS_SQL),
    "shared_attack_ips": (L, LS.SHARED_ATTACK_IPS_SQL),
    "hourly_login_outcomes": (L, LS.HOURLY_LOGIN_OUTCOMES_SQL),
    "login_event_audit": (L, LS.LOGIN_EVENT_AUDIT_SQL),
    "order_status": (O, OS.ORDER_STATUS_SQL),
    "order_timeouts": (O, OS.ORDER_TIMEOUTS_SQL),
    "orphan_payments": (O, OS.ORPHAN_PAYMENTS_SQL),
    "repeated_payments": (O, OS.REPEATED_PAYMENTS_SQL),
    "order_outcomes_hourly": (O, OS.ORDER_OUTCOMES_HOURLY_SQL),
    "pay_latency_daily": (O, OS.PAY_LATENCY_DAILY_SQL),
    "order_event_audit": (O, OS.ORDER_EVENT_AUDIT_SQL),
    "order_lifecycle": (O, OS.ORDER_LIFECYCLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    module, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, data_dir), data_dir, sql)
