"""Reporting jobs over the clickstream, the order mart and order lines.

Each job is a declarative Spark plan: grouped aggregations (combined partially
before any shuffle), equi-joins left to the optimizer, and windows only over
already aggregated rows.  Event reports read the staged events, i.e. the latest
delivery of every event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.scalars import elapsed_days, is_weekend, month_start, utc_date
from shopmart.operators import marts, sessions, staging
from shopmart.operators.stats import exact_median
from shopmart.plans.events import staged_latest
from shopmart.session import configure
from shopmart.sources.tables import read_source


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den)


def trim_space(c) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


# ---- inputs ------------------------------------------------------------------

def staged_events(spark: SparkSession, source_root: str, extra_columns=()) -> DataFrame:
    configure(spark)
    return staged_latest(read_source(spark, source_root, "web_events"), extra_columns)


def distinct_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw orders, one row per order id (repeated rows are exact copies)."""
    configure(spark)
    return read_source(spark, source_root, "shop_orders").dropDuplicates(["order_id"])


def order_totals(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw orders, one row per order id, with the totals of their lines.

    The same totals as in the order mart, without the mart's department columns
    and first-order times, so reports that need neither skip that work.
    """
    orders = distinct_orders(spark, source_root)
    items = staging.stage_order_items(read_source(spark, source_root, "order_items"))
    products = staging.stage_products(read_source(spark, source_root, "products"))
    totals = marts.order_measures(marts.enrich_items(items, products), departments=[])
    return marts.attach_measures(orders, totals)


# ---- clickstream -------------------------------------------------------------

def daily_conversion_report(events: DataFrame) -> DataFrame:
    visits = sessions.session_flags(events, {"purchased": _is("purchase")})
    return (
        visits.groupBy(utc_date("started_at").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("purchased").alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate", _ratio(F.col("purchasing_sessions"), F.col("sessions")))
    )


def daily_conversion(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits and purchasing visits per day of the visit's first event."""
    return daily_conversion_report(staged_events(spark, source_root))


def conversion_by_traffic_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits, purchasing visits and conversion per landing traffic source."""
    visits = sessions.session_source(staged_events(spark, source_root))
    return (
        visits.groupBy("traffic_source")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("purchased").alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate", _ratio(F.col("purchasing_sessions"), F.col("sessions")))
    )


def session_funnel_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits reaching each funnel stage, counted independently, per day."""
    visits = sessions.session_flags(
        staged_events(spark, source_root),
        {
            "browsed": _is("department") | _is("product"),
            "viewed_product": _is("product"),
            "carted": _is("cart"),
            "purchased": _is("purchase"),
        },
    )
    return visits.groupBy(utc_date("started_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(c).alias(c) for c in ("browsed", "viewed_product", "carted", "purchased")],
    )


def top_k_per_group(
    counts: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group.  The ``row_number() <= k`` filter
    lets Spark keep only each task's local top k before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_name, F.row_number().over(w).cast("bigint")).where(
        F.col(rank_name) <= k
    )


def brand_view_ranking(spark: SparkSession, source_root: str, k: int = 20) -> DataFrame:
    """The most viewed brands of department pages per month (top 20)."""
    views = (
        staged_events(spark, source_root)
        .where(_is("department") & F.col("brand_name").isNotNull())
        .groupBy(month_start("created_at").alias("month"), "brand_name")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = top_k_per_group(views, ["month"], [F.desc("views"), F.asc("brand_name")], k)
    return ranked.select("month", "rank", "brand_name", "views")


def daily_active_users(spark: SparkSession, source_root: str) -> DataFrame:
    ev = staged_events(spark, source_root)
    return ev.groupBy(utc_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNull()).alias("guest_events"),
    )


def session_summary(spark: SparkSession, source_root: str) -> DataFrame:
    return sessions.session_summary(staged_events(spark, source_root))


def sessions_by_inactivity_gap(spark: SparkSession, source_root: str) -> DataFrame:
    """Signed-in users' visits re-derived from a 30-minute inactivity gap."""
    ev = staged_events(spark, source_root).where(F.col("user_id").isNotNull())
    return sessions.sessionize_by_gap(ev).select(
        "user_id", "visit_number", "started_at", "ended_at", "events"
    )


def _seconds_between(start: str, end: str) -> Column:
    micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
    return micros / F.lit(1_000_000.0)


def late_arrival_report(spark: SparkSession, source_root: str) -> DataFrame:
    """How late events first arrive, per event day."""
    configure(spark)
    raw = read_source(spark, source_root, "web_events")
    firsts = raw.groupBy("id").agg(
        F.min("created_at").alias("created_at"), F.min("ingested_at").alias("first_arrival")
    )
    lag = _seconds_between("created_at", "first_arrival")
    hour = 3600.0
    return firsts.groupBy(utc_date("created_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag <= hour).alias("within_1h"),
        F.count_if((lag > hour) & (lag <= 24 * hour)).alias("within_24h"),
        F.count_if((lag > 24 * hour) & (lag <= 72 * hour)).alias("within_72h"),
        F.count_if(lag > 72 * hour).alias("over_72h"),
        F.max(F.floor(lag)).cast("bigint").alias("max_lag_seconds"),
    )


def redelivery_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Event ids delivered more than once: deliveries and distinct versions.

    Versions of an event are told apart by a 64-bit hash of their content, taken
    before the shuffle, so links and other long columns never leave the scan.
    """
    configure(spark)
    raw = read_source(spark, source_root, "web_events")
    content = [c for c in raw.columns if c not in ("id", "ingested_at")]
    # The hash skips NULLs; the flags tell a NULL from a value in the next column.
    version = F.xxhash64(*[x for c in content for x in (F.col(c).isNull(), F.col(c))])
    return (
        raw.select(F.col("id").alias("event_id"), "ingested_at", version.alias("_version"))
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("_version").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def campaign_performance(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits, purchasing visits and tagged events per campaign tag.

    One aggregation per (visit, tag), untagged events included, gives both the
    tagged event counts and each visit's purchase flag; the flag is spread over
    a visit's few tag rows with a small window, so the staged events are
    computed once.
    """
    ev = staged_events(spark, source_root, ["utm_campaign"])
    per = ev.groupBy("session_id", "utm_campaign").agg(
        F.count(F.lit(1)).alias("_events"),
        F.max(F.coalesce(_is("purchase"), F.lit(False))).alias("_bought"),
    )
    per = per.withColumn("purchased", F.max("_bought").over(Window.partitionBy("session_id")))
    return (
        per.where(F.col("utm_campaign").isNotNull())
        .groupBy("utm_campaign")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("purchased").alias("purchasing_sessions"),
            F.sum("_events").alias("events"),
        )
    )


def traffic_by_state(spark: SparkSession, source_root: str) -> DataFrame:
    ev = staged_events(spark, source_root)
    return ev.groupBy(month_start("created_at").alias("month"), "state").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(_is("purchase")).alias("purchases"),
    )


# Product page links: "/product/" and the product id in decimal digits.
PRODUCT_LINK = r"^/product/([0-9]+)\z"


def product_views_vs_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Product page views against lines sold, for every product."""
    ev = staged_events(spark, source_root)
    views = (
        ev.where(_is("product") & F.col("web_link").rlike(PRODUCT_LINK))
        .select(F.regexp_extract("web_link", PRODUCT_LINK, 1).alias("_digits"))
        .select(F.expr("try_cast(_digits AS BIGINT)").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    sales = (
        read_source(spark, source_root, "order_items")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines_sold"), F.sum("sale_price").alias("revenue"))
    )
    products = read_source(spark, source_root, "products").select(F.col("id").alias("product_id"))
    out = products.join(views, "product_id", "left").join(sales, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("lines_sold", F.lit(0)).cast("bigint").alias("lines_sold"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    ).withColumn("views_per_sale", _ratio(F.col("views"), F.col("lines_sold")))


# ---- orders and lines --------------------------------------------------------

def _known_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines with their product's columns; lines of unknown products dropped."""
    items = read_source(spark, source_root, "order_items")
    products = read_source(spark, source_root, "products").select(
        F.col("id").alias("product_id"),
        F.col("brand").alias("product_brand"),
        F.col("name").alias("product_name"),
        F.col("department").alias("product_department"),
        F.col("cost").alias("product_cost"),
        F.col("retail_price").alias("product_retail_price"),
    )
    return items.join(products, "product_id")


def discount_depth_by_brand(spark: SparkSession, source_root: str) -> DataFrame:
    """How often and how deeply each brand sells below its retail price."""
    configure(spark)
    lines = _known_lines(spark, source_root).withColumn(
        "item_discount", F.col("product_retail_price") - F.col("sale_price")
    )
    agg = lines.groupBy(trim_space("product_brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("item_discount") > 0).alias("discounted_lines"),
        F.sum("item_discount").alias("discount_total"),
        F.sum(F.when(F.col("item_discount").isNotNull(), F.col("product_retail_price"))).alias("_retail"),
    )
    return agg.select(
        "brand", "lines", "discounted_lines", "discount_total",
        _ratio(F.col("discount_total"), F.col("_retail")).alias("discount_rate"),
    )


def customer_value_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Per buyer: orders, lines, revenue, first and last order, days between."""
    orders = distinct_orders(spark, source_root).where(F.col("user_id").isNotNull())
    per_order = (
        read_source(spark, source_root, "order_items")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sale_price").alias("_revenue"))
    )
    joined = orders.select("order_id", "user_id", "created_at").join(per_order, "order_id", "left")
    out = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return out.withColumn("active_days", elapsed_days("first_order_at", "last_order_at"))


def basket_size_distribution(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders by number of lines, per month and status."""
    orders = distinct_orders(spark, source_root)
    lines = marts.items_per_order(read_source(spark, source_root, "order_items"))
    joined = orders.select("order_id", "status", "created_at").join(lines, "order_id", "left")
    return joined.groupBy(
        month_start("created_at").alias("month"),
        "status",
        F.coalesce("num_of_items_in_order", F.lit(0)).cast("bigint").alias("lines"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def _sales_metrics(orders: DataFrame, keys: list[Column], *more: Column) -> DataFrame:
    """Order count, revenue, profit, average value and margin per group of orders
    that are unique by id; ``more`` are further aggregates."""
    return (
        orders.groupBy(*keys)
        .agg(
            F.count("order_id").alias("orders"),
            F.sum(F.coalesce("total_sale_price", F.lit(0.0))).alias("revenue"),
            F.sum(F.coalesce("total_profit", F.lit(0.0))).alias("profit"),
            *more,
        )
        .withColumn("aov", _ratio(F.col("revenue"), F.col("orders")))
        .withColumn("margin", _ratio(F.col("profit"), F.col("revenue")))
    )


def daily_sales_by_status(spark: SparkSession, source_root: str) -> DataFrame:
    return _sales_metrics(
        order_totals(spark, source_root),
        [utc_date("created_at").alias("order_date"), F.col("status").alias("order_status")],
    ).select("order_date", "order_status", "orders", "revenue", "profit", "aov", "margin")


def monthly_order_metrics(spark: SparkSession, source_root: str) -> DataFrame:
    """The shop's headline metrics per month, every status included."""
    return _sales_metrics(
        order_totals(spark, source_root),
        [month_start("created_at").alias("month")],
        F.count_distinct("user_id").alias("buyers"),
    ).select("month", "orders", "buyers", "revenue", "profit", "aov", "margin")


def department_margin_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    items = read_source(spark, source_root, "order_items")
    products = staging.stage_products(read_source(spark, source_root, "products"))
    lines = marts.enrich_items(
        items.select(
            F.col("id").alias("order_item_id"), "order_id", "user_id", "product_id",
            F.col("sale_price").alias("item_sale_price"), "created_at",
        ),
        products,
        keep=["created_at"],
    )
    return lines.groupBy(month_start("created_at").alias("month"), "product_department").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("item_sale_price").alias("sales"),
        F.sum("product_cost").alias("cost"),
        F.sum("item_profit").alias("profit"),
        F.sum("item_discount").alias("discount"),
    )


def top_products_by_department(spark: SparkSession, source_root: str, k: int = 10) -> DataFrame:
    """The best-selling products by revenue within each department.

    Lines are summed per product before products are joined, so brands and
    names are never carried along with single lines.
    """
    configure(spark)
    sales = (
        read_source(spark, source_root, "order_items")
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    products = (
        read_source(spark, source_root, "products")
        .where(F.col("department").isNotNull())
        .select(F.col("id").alias("product_id"), "department", "brand", "name")
    )
    ranked = top_k_per_group(
        sales.join(products, "product_id"), ["department"], [F.desc("revenue"), F.asc("product_id")], k
    )
    return ranked.select("department", "rank", "product_id", "brand", "name", "revenue", "lines")


def _buyers(spark: SparkSession, source_root: str) -> DataFrame:
    """Per buyer: cohort month (month of the first order) and order count."""
    orders = distinct_orders(spark, source_root).where(F.col("user_id").isNotNull())
    return orders.groupBy("user_id").agg(
        month_start(F.min("created_at")).alias("cohort_month"),
        F.count(F.lit(1)).alias("_orders"),
    )


def repeat_purchase_rate(spark: SparkSession, source_root: str) -> DataFrame:
    buyers = _buyers(spark, source_root)
    return (
        buyers.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", _ratio(F.col("repeat_buyers"), F.col("buyers")))
    )


def monthly_cohort_retention(spark: SparkSession, source_root: str) -> DataFrame:
    buyers = _buyers(spark, source_root).select("user_id", "cohort_month")
    sizes = buyers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        distinct_orders(spark, source_root)
        .where(F.col("user_id").isNotNull())
        .select("user_id", month_start("created_at").alias("_month"))
        .distinct()
        .join(buyers, "user_id")
    )
    months_after = (
        (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    ).cast("bigint")
    counts = active.groupBy("cohort_month", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_buyers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "active_buyers", "cohort_size",
        _ratio(F.col("active_buyers"), F.col("cohort_size")).alias("retention"),
    )


def return_rate_by_brand(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    orders = distinct_orders(spark, source_root).select(
        "order_id", F.col("status").alias("order_status")
    )
    lines = _known_lines(spark, source_root).join(orders, "order_id")
    returned = F.lower(trim_space("order_status")) == "returned"
    return (
        lines.groupBy(trim_space("product_brand").alias("brand"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(returned).alias("returned_lines"),
        )
        .withColumn("return_rate", _ratio(F.col("returned_lines"), F.col("lines")))
    )


def fulfillment_times_by_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Ship and transit times in hours per month: counts, means, exact medians."""
    orders = distinct_orders(spark, source_root).withColumn("month", month_start("created_at"))
    steps = (("shipped", "ship", "created_at", "shipped_at"),
             ("delivered", "transit", "shipped_at", "delivered_at"))
    hours = [
        F.struct(
            F.lit(name).alias("step"),
            F.when(F.col(end) >= F.col(start), _seconds_between(start, end) / 3600.0).alias("h"),
        )
        for name, _, start, end in steps
    ]
    times = orders.select("month", F.inline(F.array(*hours)))
    stats = exact_median(times, ["month", "step"], "h", bin_width=1.0)
    by_month = stats.groupBy("month").agg(*[
        F.max(F.when(F.col("step") == name, F.col(stat))).alias(column)
        for name, kind, _, _ in steps
        for stat, column in (("n", f"{name}_orders"), ("mean", f"mean_{kind}_hours"), ("median", f"median_{kind}_hours"))
    ])
    return orders.select("month").distinct().join(by_month, "month", "left").select(
        "month",
        F.coalesce("shipped_orders", F.lit(0)).cast("bigint").alias("shipped_orders"),
        "mean_ship_hours",
        "median_ship_hours",
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        "mean_transit_hours",
        "median_transit_hours",
    )


def weekend_sales_share(spark: SparkSession, source_root: str) -> DataFrame:
    per = order_totals(spark, source_root).groupBy(
        month_start("created_at").alias("month"),
        is_weekend("created_at").alias("order_was_created_on_weekend"),
    ).agg(
        F.count("order_id").alias("orders"),
        F.sum(F.coalesce("total_sale_price", F.lit(0.0))).alias("revenue"),
    )
    # At most two rows per month reach this window.
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("revenue_share", _ratio(F.col("revenue"), month_total))


# ---- further reports ---------------------------------------------------------

def order_status_cleanup_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw status spellings with counts and the exported status each one means.

    A spelling maps to an exported status when it equals one after trimming
    outer white space and ignoring case; ``exact`` tells whether it already
    is one.  Spellings that match none map to NULL.
    """
    from shopmart.plans.suites import ORDER_STATUSES

    configure(spark)
    orders = read_source(spark, source_root, "shop_orders")
    counted = orders.groupBy(F.col("status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    folded = F.lower(trim_space("raw_status"))
    canonical = F.lit(None).cast("string")
    for s in reversed(ORDER_STATUSES):
        canonical = F.when(folded == s.lower(), F.lit(s)).otherwise(canonical)
    return counted.select(
        "raw_status",
        canonical.alias("canonical_status"),
        F.col("raw_status").isin(list(ORDER_STATUSES)).alias("exact"),
        "occurrences",
    ).withColumn("exact", F.coalesce("exact", F.lit(False)))


def conversion_by_campaign_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits, purchasing visits and conversion per campaign tag and visit day
    (the day of the visit's first event)."""
    ev = staged_events(spark, source_root, ["utm_campaign"])
    per = ev.groupBy("session_id", "utm_campaign").agg(
        F.min("created_at").alias("_first"),
        F.max(F.coalesce(_is("purchase"), F.lit(False))).alias("_bought"),
    )
    visit = Window.partitionBy("session_id")
    per = per.withColumn("started_at", F.min("_first").over(visit)).withColumn(
        "purchased", F.max("_bought").over(visit)
    )
    return (
        per.where(F.col("utm_campaign").isNotNull())
        .groupBy("utm_campaign", utc_date("started_at").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("purchased").alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate", _ratio(F.col("purchasing_sessions"), F.col("sessions")))
    )


# Events per ordering bucket of a visit; a visit longer than this is ordered in
# pieces, so no single visit has to be sorted in one task.
TRANSITION_BUCKET = 1000


def page_transitions(events: DataFrame, bucket: int = TRANSITION_BUCKET) -> DataFrame:
    """Counts of moves from one event type to the next within visits, in
    ``(sequence_number, event_id)`` order.

    Events are ordered only within ``(visit, sequence_number // bucket)``; the
    move across a bucket edge comes from a small per-bucket table of first and
    last event types.
    """
    ev = events.select(
        "session_id", "sequence_number", "event_id", "event_type",
        F.floor(F.col("sequence_number") / bucket).alias("_b"),
    )
    order = ["sequence_number", "event_id"]
    w = Window.partitionBy("session_id", "_b").orderBy(*order)
    inner = ev.select(
        F.lag("event_type").over(w).alias("from_type"),
        F.col("event_type").alias("to_type"),
        F.lag("event_id").over(w).alias("_prev_id"),
    ).where(F.col("_prev_id").isNotNull()).drop("_prev_id")
    ends = ev.groupBy("session_id", "_b").agg(
        F.min_by("event_type", F.struct(*order)).alias("_first"),
        F.max_by("event_type", F.struct(*order)).alias("_last"),
    )
    by_visit = Window.partitionBy("session_id").orderBy("_b")
    edges = ends.select(
        F.lag("_last").over(by_visit).alias("from_type"),
        F.col("_first").alias("to_type"),
        F.lag("_b").over(by_visit).alias("_prev"),
    ).where(F.col("_prev").isNotNull()).drop("_prev")
    return inner.unionByName(edges).groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def page_transition_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Moves from one event type to the next within visits, with counts."""
    return page_transitions(staged_events(spark, source_root))
