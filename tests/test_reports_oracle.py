"""Reporting jobs return the rows their SQL statements state."""

import pytest

from shopmart.plans import centers, reports
from shopmart.plans.sql import load
from tests.oracle import assert_same_rows

CASES = [
    (reports.daily_conversion, "daily_conversion"),
    (reports.conversion_by_traffic_source, "conversion_by_traffic_source"),
    (reports.session_funnel_by_day, "session_funnel_by_day"),
    (reports.brand_view_ranking, "brand_view_ranking"),
    (reports.daily_active_users, "daily_active_users"),
    (reports.session_summary, "session_summary"),
    (reports.sessions_by_inactivity_gap, "sessions_by_inactivity_gap"),
    (reports.late_arrival_report, "late_arrival_report"),
    (reports.redelivery_report, "redelivery_report"),
    (reports.campaign_performance, "campaign_performance"),
    (reports.traffic_by_state, "traffic_by_state"),
    (reports.product_views_vs_sales, "product_views_vs_sales"),
    (reports.discount_depth_by_brand, "discount_depth_by_brand"),
    (reports.customer_value_summary, "customer_value_summary"),
    (reports.basket_size_distribution, "basket_size_distribution"),
    (reports.daily_sales_by_status, "daily_sales_by_status"),
    (reports.monthly_order_metrics, "monthly_order_metrics"),
    (reports.department_margin_by_month, "department_margin_by_month"),
    (reports.top_products_by_department, "top_products_by_department"),
    (reports.repeat_purchase_rate, "repeat_purchase_rate"),
    (reports.monthly_cohort_retention, "monthly_cohort_retention"),
    (reports.return_rate_by_brand, "return_rate_by_brand"),
    (reports.fulfillment_times_by_month, "fulfillment_times_by_month"),
    (reports.weekend_sales_share, "weekend_sales_share"),
    (reports.order_status_cleanup_report, "order_status_spellings"),
    (reports.conversion_by_campaign_day, "conversion_by_campaign_day"),
    (centers.center_lines_by_month, "center_lines_by_month"),
    (reports.page_transition_report, "page_transitions"),
]


def test_page_transitions_do_not_depend_on_the_bucket(spark, sf001):
    events = reports.staged_events(spark, sf001)
    small = reports.page_transitions(events, bucket=2)
    assert_same_rows(small, load("page_transitions"), sf001)
