"""Physical plans: pruned scans, pushed filters, pruned partitions, no Python."""

from shopmart.operators import marts, staging
from shopmart.plans import events, reports
from shopmart.sources.tables import read_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mart_plan_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    orders = staging.stage_orders(read_source(spark, sf001, "shop_orders"))
    items = staging.stage_order_items(read_source(spark, sf001, "order_items"))
    products = staging.stage_products(read_source(spark, sf001, "products"))
    mart = marts.dim_orders(orders, marts.enrich_items(items, products), ["Men", "Women"])
    text = formatted(mart)
    assert "Python" not in text
    assert "ReadSchema: struct<id:bigint,cost:double,retail_price:double,department:string>" in text
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,sale_price:double>" in text


def test_event_reports_read_only_needed_columns_and_limit_groups_early(spark, sf001):
    text = formatted(reports.daily_active_users(spark, sf001))
    assert (
        "ReadSchema: struct<id:bigint,user_id:bigint,session_id:string,"
        "created_at:timestamp_ntz,ingested_at:timestamp_ntz>" in text
    )
    assert "WindowGroupLimit" in text
    assert "Python" not in text


def test_day_reads_prune_partitions_and_push_filters(spark, sf001, tmp_path):
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    load.run(read_source(spark, sf001, "web_events"), "2026-02-10 00:00:00")
    df = load.table.read_days(["2026-02-08", "2026-02-09"]).where(
        "created_at >= timestamp_ntz'2026-02-08 12:00:00'"
    ).select("event_id")
    text = formatted(df)
    folders = load.table.day_folders()
    read = {f.split("/_day=")[1].split("/")[0] for f in df.inputFiles()}
    assert read == {"2026-02-08", "2026-02-09"}
    assert all(folders[d] for d in read)
    assert "GreaterThanOrEqual(created_at,2026-02-08T12:00)" in text
    assert "In(event_date, [2026-02-08,2026-02-09])" in text
    assert "ReadSchema: struct<event_id:bigint,created_at:timestamp_ntz,event_date:date>" in text


def test_top_k_keeps_local_top_k_before_shuffle(spark, sf001):
    text = formatted(reports.brand_view_ranking(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
