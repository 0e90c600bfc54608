"""Behaviour-feed jobs against their oracle SQL, on a small scale and on the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import behavior as B
from tidemark.plans import behavior_sql as S

CASES = {
    "ingest_behavior": S.INGEST_BEHAVIOR_SQL,
    "behavior_rejects": S.BEHAVIOR_REJECTS_SQL,
    "publish_behavior_topic": S.PUBLISH_BEHAVIOR_TOPIC_SQL,
    "late_behavior_records": S.LATE_BEHAVIOR_RECORDS_SQL,
    "validate_behavior_feed": S.VALIDATE_BEHAVIOR_FEED_SQL,
    "land_behavior_by_day": S.LAND_BEHAVIOR_BY_DAY_SQL,
    "sliding_item_counts": S.SLIDING_ITEM_COUNTS_SQL,
    "hot_items": S.HOT_ITEMS_SQL,
    "hot_items_report": S.HOT_ITEMS_REPORT_SQL,
    "hot_categories": S.HOT_CATEGORIES_SQL,
    "hot_items_per_category": S.HOT_ITEMS_PER_CATEGORY_SQL,
    "hot_items_by_behavior": S.HOT_ITEMS_BY_BEHAVIOR_SQL,
    "item_rank_history": S.ITEM_RANK_HISTORY_SQL,
    "hourly_page_views": S.HOURLY_PAGE_VIEWS_SQL,
    "hourly_visitors": S.HOURLY_VISITORS_SQL,
    "daily_top_items": S.DAILY_TOP_ITEMS_SQL,
    "top_items_overall": S.TOP_ITEMS_OVERALL_SQL,
    "behavior_funnel_daily": S.BEHAVIOR_FUNNEL_DAILY_SQL,
    "behavior_mix_hourly": S.BEHAVIOR_MIX_HOURLY_SQL,
    "hot_items_as_arrived": S.HOT_ITEMS_AS_ARRIVED_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(B, name)(spark, data_dir)
    assert_same(df, data_dir, CASES[name])
