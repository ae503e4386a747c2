"""Hand-sized cases for the mart, brand extraction, checks and contracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType, DoubleType, StringType

from shopmart.functions import scalars
from shopmart.operators import marts, quality, staging
from shopmart.plans import contracts, suites


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def mart_inputs(spark):
    # Made-up products, lines and orders for the test.
    products = spark.createDataFrame(
        [(1, 4.0, 10.0, "Men", "a"), (2, 6.0, 20.0, "Women", "b")],
        "product_id long, cost double, retail_price double, department string, brand string",
    )
    items = spark.createDataFrame(
        [(1, 1, 1, 1, 9.0), (2, 1, 1, 2, 20.0), (3, 2, 1, 1, 10.0), (4, 4, 2, 99, 5.0), (5, 9, 3, 1, 10.0)],
        "order_item_id long, order_id long, user_id long, product_id long, item_sale_price double",
    )
    orders = spark.createDataFrame(
        [
            (1, 1, ts("2024-01-05 23:00:00"), None, None, None, "Complete", 2),
            (2, 1, ts("2024-01-06 01:00:00"), None, None, None, "Complete", 1),
            (3, 1, ts("2024-01-07 23:00:00"), None, None, None, "Complete", 1),
            (4, 2, ts("2024-01-08 00:00:00"), None, None, None, "Complete", 2),
        ],
        "order_id long, user_id long, created_at timestamp_ntz, returned_at timestamp_ntz, "
        "delivered_at timestamp_ntz, shipped_at timestamp_ntz, status string, num_items_ordered long",
    )
    return orders, items, products


def test_mart_hand_case(spark, mart_inputs):
    orders, items, products = mart_inputs
    enriched = marts.enrich_items(items, products)
    mart = quality.enforce_contract(marts.dim_orders(orders, enriched), contracts.ORDERS_MART)
    rows = {r["order_id"]: r for r in mart.collect()}
    expect = {
        1: (False, 29.0, 10.0, 19.0, 1.0, 9.0, 20.0, 0),
        2: (True, 10.0, 4.0, 6.0, 0.0, 10.0, 0.0, 0),
        3: (True, None, None, None, None, None, None, 2),
        4: (False, 5.0, None, None, None, 0.0, 0.0, 0),
    }
    cols = ["order_was_created_on_weekend", "total_sale_price", "total_product_cost", "total_profit",
            "total_discount", "total_sold_menswear", "total_sold_womenswear", "days_since_first_order"]
    for oid, want in expect.items():
        assert tuple(rows[oid][c] for c in cols) == want, oid


def test_reconciliation_and_references(spark, mart_inputs):
    orders, items, products = mart_inputs
    recon = quality.reconcile_counts(orders, items, "order_id", "num_items_ordered")
    got = {(r["order_id"], r["item_order_id"]) for r in recon.collect()}
    assert got == {(None, 9), (3, None), (4, 4)}
    report = {r["check"]: r["failures"] for r in quality.run_checks(
        items, suites.order_items_suite(orders, products)).collect()}
    assert report["order_id_in_orders"] == 1
    assert report["product_id_in_products"] == 1


def test_new_department_fails_contract(spark, mart_inputs):
    orders, items, products = mart_inputs
    kids = products.unionByName(
        spark.createDataFrame([(3, 1.0, 2.0, "Kids", "c")], products.schema)
    )
    more = items.unionByName(spark.createDataFrame([(6, 1, 1, 3, 2.0)], items.schema))
    mart = marts.dim_orders(orders, marts.enrich_items(more, kids))
    assert "total_sold_kidsswear" in mart.columns
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(mart, contracts.ORDERS_MART)


def test_department_without_sales_fails_contract(spark, mart_inputs):
    orders, items, products = mart_inputs
    only_men = items.where(F.col("product_id") == 1)
    mart = marts.dim_orders(orders, marts.enrich_items(only_men, products))
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(mart, contracts.ORDERS_MART)


def test_contract_rejects_type_and_extra_columns(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, 1)], "order_item_id long, order_id long, user_id long, product_id long, item_sale_price long")
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df, contracts.STAGED_ORDER_ITEMS)
    df2 = spark.createDataFrame([(1, 1, 1, 1, 1.0, "x")], "order_item_id long, order_id long, user_id long, product_id long, item_sale_price double, extra string")
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df2, contracts.STAGED_ORDER_ITEMS)
    ok = quality.enforce_contract(df2.drop("extra"), contracts.STAGED_ORDER_ITEMS)
    assert ok.columns == contracts.STAGED_ORDER_ITEMS.fieldNames()


def test_not_null_guard_aborts_write_and_keeps_old_table(spark, tmp_path):
    from shopmart.sources.tables import write_table

    path = str(tmp_path / "t")
    good = spark.createDataFrame([(1,), (2,)], "k long")
    write_table(good, path)
    bad = quality.require_not_null(spark.createDataFrame([(1,), (None,)], "k long"), ["k"])
    with pytest.raises(Exception):
        write_table(bad, path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2]


# Links made up for the test, covering each rule of the brand extraction.
BRAND_CASES = [
    ("/a/brand/x", "x"),
    ("/a/brand/x/brand/y", "y"),
    ("/a/brand/x/p?q=1", "x/p?q=1"),
    ("/cart", None),
    ("/brand/x", None),
    ("/a/brand/", None),
    ("/a/Brand/x", None),
    (None, None),
    ("/a/brand/x\r\n", "x\r"),
    ("/a/brand//brand/z", "z"),
    ("/a/brand/x\n/b/brand/y", "y"),
    ("/a/brand/x\n", "x"),
]


def test_brand_extraction(spark):
    df = spark.createDataFrame([(u,) for u, _ in BRAND_CASES], "u string")
    got = [r[0] for r in df.select(scalars.brand_name("u")).collect()]
    assert got == [b for _, b in BRAND_CASES]


def test_brand_function_in_sql(spark):
    scalars.register_functions(spark)
    assert spark.sql("SELECT get_brand_name('/d/men/brand/acme') AS b").first()[0] == "acme"


def test_weekend_and_elapsed_days(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-05 23:00:00"), ts("2024-01-06 01:00:00")),
         (ts("2024-01-06 00:00:00"), ts("2024-01-07 23:59:59")),
         (ts("2024-01-01 00:00:00"), ts("2024-01-08 00:00:00"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(scalars.is_weekend("a"), scalars.is_weekend("b"), scalars.elapsed_days("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(False, True, 0), (True, True, 1), (False, False, 7)]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "k long")
    rep = {r["check"]: r["failures"] for r in quality.run_checks(
        df, [quality.not_null("k"), quality.unique("k"), quality.primary_key("k")]).collect()}
    assert rep == {"k_not_null": 2, "k_unique": 1, "k_primary_key": 2}
    single_null = spark.createDataFrame([(1,), (None,)], "k long")
    rep = quality.run_checks(single_null, [quality.primary_key("k")]).first()
    assert rep["failures"] == 1 and rep["status"] == "error"


def test_accepted_values_range_and_scoped(spark):
    df = spark.createDataFrame(
        [("Shipped", 1.0), ("shipped", -1.0), ("shipped", 2.0), (None, None), ("Returned ", 0.0)],
        "s string, v double",
    )
    rep = {r["check"]: (r["failures"], r["status"]) for r in quality.run_checks(df, [
        quality.accepted_values("s", ["Shipped", "Returned"], name="acc"),
        quality.between("v", min_value=0, name="v_min_0"),
        quality.not_null("v", name="v_when_shipped", where=F.col("s") == "Shipped"),
        quality.row_count_equals(2),
    ]).collect()}
    assert rep["acc"] == (2, "warn")
    assert rep["v_min_0"] == (1, "warn")
    assert rep["v_when_shipped"] == (0, "pass")
    assert rep["row_count_2"] == (1, "warn")


def test_gate_fails_only_on_error(spark):
    ok = spark.createDataFrame([("m", "c", "warn", 3, "warn")], "model string, check string, severity string, failures long, status string")
    assert quality.gate(ok) == []
    bad = ok.unionByName(spark.createDataFrame([("m", "k", "error", 1, "error")], ok.schema))
    with pytest.raises(quality.QualityGateError):
        quality.gate(bad)


def test_failing_rows_one_row_per_check(spark):
    orders = spark.createDataFrame(
        [(1, None, ts("2024-01-01 00:00:00"), None, None, None, "Returned", 1),
         (2, 5, ts("2024-01-01 00:00:00"), None, None, None, "Shipped", 1)],
        "order_id long, user_id long, created_at timestamp_ntz, returned_at timestamp_ntz, "
        "delivered_at timestamp_ntz, shipped_at timestamp_ntz, status string, num_items_ordered long",
    )
    rows = sorted((r["check"], r["order_id"]) for r in quality.failing_rows(orders, suites.orders_suite()).collect())
    assert rows == [("returned_at_required", 1), ("shipped_at_required", 2), ("user_id_not_null", 1)]


def test_stage_table_and_prefix(spark):
    df = spark.createDataFrame([("x", 1, 2.0)], "b string, id long, total_x double")
    staged = staging.stage_table(df, "orders")
    assert staged.columns == ["order_id", "b", "total_x"]
    assert staging.select_by_prefix(staged, "total").columns == ["TOTAL_X"]


def test_column_values_rank(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("b",), ("c",)], "s string")
    got = [tuple(r) for r in marts.column_values(df, "s").orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3), (None, 1, 4)]


def test_column_values_rank_across_partitions(spark):
    """Ranks run on over the sorted partitions without gaps."""
    df = spark.range(5000).select((F.col("id") % 3001).cast("string").alias("s"))
    got = [tuple(r) for r in marts.column_values(df.repartition(7), "s").orderBy("rank").collect()]
    values = sorted((-(2 if v < 1999 else 1), str(v)) for v in range(3001))
    assert got == [(v, -n, rank) for rank, (n, v) in enumerate(values, 1)]


def test_pivot_names_collide(spark):
    with pytest.raises(ValueError):
        marts.pivot_sums("d", "v", ["Men", "MEN"])


def test_freshness_grades_and_gate(spark):
    from shopmart.plans import checks

    events = spark.createDataFrame([(ts("2026-04-30 23:30:00"),)], "created_at timestamp_ntz")
    rep = checks.events_freshness(events, checks.FRESHNESS_CHECK_TIMES).orderBy("as_of").collect()
    assert [r["status"] for r in rep] == ["pass", "warn", "error"]
    assert rep[0]["age_seconds"] == 6 * 3600 + 1800
    with pytest.raises(checks.StaleSourceError):
        checks.freshness_gate(checks.events_freshness(events, checks.FRESHNESS_CHECK_TIMES))
    checks.freshness_gate(checks.events_freshness(events, ["2026-05-01 00:00:00"]))
    empty = events.limit(0)
    assert checks.events_freshness(empty, ["2026-05-01 00:00:00"]).first()["status"] == "error"


def test_overwrite_keeps_descriptions(spark, tmp_path):
    from shopmart.sources.tables import table_description, write_table

    path = str(tmp_path / "orders")
    write_table(spark.createDataFrame([(1, "x")], "order_id long, status string"), path, "old")
    df = spark.createDataFrame([(2,)], "order_id long")
    write_table(df, path, "Staged orders.", {"order_id": "Order key."})
    back = spark.read.parquet(path)
    assert [tuple(r) for r in back.collect()] == [(2,)]
    assert back.schema["order_id"].metadata["comment"] == "Order key."
    assert table_description(spark, path)["description"] == "Staged orders."


def test_as_of_join(spark):
    from shopmart.operators.asof import as_of_join

    # Made-up lines and center versions for the test, including a gap before
    # the first version, an open version and an unknown center.
    lines = spark.createDataFrame(
        [(1, 10, ts("2024-01-01 00:00:00")), (2, 10, ts("2024-01-05 12:00:00")),
         (3, 10, ts("2024-01-10 00:00:00")), (4, 10, ts("2024-02-01 00:00:00")),
         (5, 20, ts("2024-01-03 00:00:00")), (6, None, ts("2024-01-03 00:00:00")),
         (7, 10, ts("2023-12-31 23:59:59"))],
        "line long, center long, at timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [(10, "a", ts("2024-01-01 00:00:00"), ts("2024-01-10 00:00:00")),
         (10, "b", ts("2024-01-10 00:00:00"), None)],
        "k long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    joined = as_of_join(lines, versions, "center", "k", "at")
    want = {1: "a", 2: "a", 3: "b", 4: "b", 5: None, 6: None, 7: None}
    for df in (joined, joined.hint("merge")):
        assert {r["line"]: r["name"] for r in df.collect()} == want
        assert df.count() == 7


def test_column_values_limit(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("b",), ("c",)], "s string")
    got = [tuple(r) for r in marts.column_values(df, "s", limit=2).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2)]
