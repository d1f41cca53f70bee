"""Reports with an exact SQL statement, against DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tillroll.plans import audits, geography, payments, reports, reviews
from tillroll.plans.warehouse import StarSchema

CASES = [
    (reports, "lifecycle_status_counts"), (reports, "order_basket_sizes"),
    (reviews, "duplicate_review_ids"), (geography, "zip_centroids"),
    (audits, "orphan_references"), (audits, "raw_duplicate_report"), (audits, "load_reconciliation"),
    (reports, "daily_order_funnel"), (reviews, "review_complaint_terms"), (reviews, "review_text_length_by_score"),
]
STAR_REPORTS = [
    "monthly_sales", "sales_by_weekday", "sales_by_iso_week", "category_sales",
    "merchant_sales", "customer_state_sales", "payment_type_mix", "state_to_state_flows",
    "delivery_performance_by_state", "late_delivery_by_month", "customer_order_frequency",
    "product_price_history", "sales_cube", "seller_state_lead_times",
]


@pytest.mark.parametrize("module,name", CASES)
def test_report_matches_sql(spark, sf_small, odd_dir, module, name):
    for folder in (sf_small, odd_dir):
        df = getattr(module, f"{name}_job")(spark, folder)
        assert_same_rows(df, folder, getattr(module, f"{name.upper()}_SQL"))


@pytest.fixture(scope="module")
def stars(spark, sf_small, odd_dir):
    return {folder: StarSchema.from_raw(spark, folder) for folder in (sf_small, odd_dir)}


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_star_report_matches_sql(stars, name):
    for folder, star in stars.items():
        assert_same_rows(getattr(reports, name)(star), folder, getattr(reports, f"{name.upper()}_SQL"))


def test_payment_split_matches_sql(stars):
    for folder, star in stars.items():
        assert_same_rows(payments.payment_line_allocation(star), folder, payments.PAYMENT_LINE_ALLOCATION_SQL)
