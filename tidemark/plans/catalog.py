"""The batch jobs by name, for the command line."""

from __future__ import annotations

from tidemark.plans import access, behavior, customers, journeys, logins, orders

JOBS = {
    # behaviour feed
    "ingest_behavior": behavior.ingest_behavior,
    "behavior_rejects": behavior.behavior_rejects,
    "validate_behavior_feed": behavior.validate_behavior_feed,
    "land_behavior_by_day": behavior.land_behavior_by_day,
    "publish_behavior_topic": behavior.publish_behavior_topic,
    "late_behavior_records": behavior.late_behavior_records,
    "sliding_item_counts": behavior.sliding_item_counts,
    "hot_items": behavior.hot_items,
    "hot_items_report": behavior.hot_items_report,
    "hot_categories": behavior.hot_categories,
    "hot_items_per_category": behavior.hot_items_per_category,
    "hot_items_by_behavior": behavior.hot_items_by_behavior,
    "item_rank_history": behavior.item_rank_history,
    "hourly_page_views": behavior.hourly_page_views,
    "hourly_visitors": behavior.hourly_visitors,
    "approx_hourly_visitors": behavior.approx_hourly_visitors,
    "daily_top_items": behavior.daily_top_items,
    "top_items_overall": behavior.top_items_overall,
    "behavior_funnel_daily": behavior.behavior_funnel_daily,
    "behavior_mix_hourly": behavior.behavior_mix_hourly,
    "hot_items_as_arrived": behavior.hot_items_as_arrived,
    # access logs
    "ingest_access_log": access.ingest_access_log,
    "access_log_rejects": access.access_log_rejects,
    "validate_access_log": access.validate_access_log,
    "sliding_url_counts": access.sliding_url_counts,
    "top_urls": access.top_urls,
    "top_urls_report": access.top_urls_report,
    "top_paths": access.top_paths,
    "url_rank_history": access.url_rank_history,
    "top_client_ips": access.top_client_ips,
    "requests_per_minute": access.requests_per_minute,
    "approx_daily_client_ips": access.approx_daily_client_ips,
    "approx_top_urls": access.approx_top_urls,
    # logins
    "login_bursts": logins.login_bursts,
    "login_bursts_by_ip": logins.login_bursts_by_ip,
    "login_pairs": logins.login_pairs,
    "login_pairs_by_ip": logins.login_pairs_by_ip,
    "fail_then_success": logins.fail_then_success,
    "top_failing_users": logins.top_failing_users,
    "login_fail_runs": logins.login_fail_runs,
    "shared_attack_ips": logins.shared_attack_ips,
    "hourly_login_outcomes": logins.hourly_login_outcomes,
    "login_event_audit": logins.login_event_audit,
    # orders
    "order_status": orders.order_status,
    "order_timeouts": orders.order_timeouts,
    "orphan_payments": orders.orphan_payments,
    "repeated_payments": orders.repeated_payments,
    "order_outcomes_hourly": orders.order_outcomes_hourly,
    "pay_latency_daily": orders.pay_latency_daily,
    "approx_pay_latency_quantiles": orders.approx_pay_latency_quantiles,
    "order_event_audit": orders.order_event_audit,
    "order_lifecycle": orders.order_lifecycle,
    # visitors and customers
    "order_status_by_customer": customers.order_status_by_customer,
    "timeout_revenue_daily": customers.timeout_revenue_daily,
    "sliding_sales": customers.sliding_sales,
    "takeover_orders": customers.takeover_orders,
    "user_sessions": journeys.user_sessions,
    "next_items": journeys.next_items,
    "purchase_journeys": journeys.purchase_journeys,
    "sliding_visitors": journeys.sliding_visitors,
    "hot_items_corrections": journeys.hot_items_corrections,
}
