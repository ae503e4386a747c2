"""The mart and staging jobs return the rows their SQL statements state."""

import pytest

from shopmart.plans import builds, centers
from shopmart.plans.sql import load
from tests.oracle import assert_same_rows

CASES = [
    (builds.staged_orders_build, "staged_orders"),
    (builds.staged_order_items_build, "staged_order_items"),
    (builds.staged_products_v1_build, "staged_products_v1"),
    (builds.staged_products_v2_build, "staged_products_v2"),
    (builds.enriched_items_build, "enriched_items"),
    (builds.orders_mart_build, "orders_mart"),
    (builds.first_order_per_user, "first_order_per_user"),
    (builds.column_values, "column_values"),
    (builds.select_by_prefix, "mart_totals"),
    (builds.stage_generic, "order_lines_generic"),
    (centers.centers_with_seed, "centers_with_seed"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), load(sql), sf001)
