"""Sales, promotion, inventory and risk KPIs over cleaned and risk tables.

Revenue is units sold x shelf price (the discount is ignored); a NULL price
gives NULL revenue, which sums skip. Every aggregate here is a grouped
aggregation that Spark splits into a partial (map-side) and a final step, so
a store holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import INF, finite, half_even
from shelfwise.operators.ordering import global_position

KEY = ["store_id", "product_id"]


def revenue() -> Column:
    return F.col("units_sold") * F.col("price")


def with_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` unless the table already has it."""
    return df if "revenue" in df.columns else df.withColumn("revenue", revenue())


def _sum0(col) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def sales_summary(cleaned: DataFrame) -> DataFrame:
    """Units, revenue and volume-weighted price for every store/product filter.

    One ``cube`` over the key answers all four filter shapes (pair, store
    with all products, product with all stores, all) in a single aggregation.
    """
    df = with_revenue(cleaned)
    cube = df.cube(*KEY).agg(
        _sum0("units_sold").cast("long").alias("total_units_sold"),
        _sum0("revenue").cast("double").alias("total_revenue"),
        F.grouping_id().alias("_g"))
    out = cube.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit("ALL")).otherwise(F.col("store_id")).alias("store_id"),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit("ALL")).otherwise(F.col("product_id")).alias("product_id"),
        "total_units_sold", "total_revenue")
    return out.withColumn("avg_selling_price", F.when(
        F.col("total_units_sold") == 0, F.lit(0.0)).otherwise(
        half_even(F.col("total_revenue") / F.col("total_units_sold"), 2)))


def sales_kpis(cleaned: DataFrame) -> DataFrame:
    df = with_revenue(cleaned)
    return df.agg(_sum0("revenue").cast("double").alias("total_revenue"),
                  _sum0("units_sold").cast("long").alias("total_units"),
                  F.avg("price").alias("mean_price"))


def daily_revenue(cleaned: DataFrame, by_store: bool = False) -> DataFrame:
    df = with_revenue(cleaned).filter(F.col("date").isNotNull())
    keys = ["date", "store_id"] if by_store else ["date"]
    out = df.groupBy(*keys).agg(_sum0("revenue").cast("double").alias("revenue"),
                                _sum0("units_sold").cast("long").alias("units"))
    if not by_store:
        out = out.withColumn("store_id", F.lit(None).cast("string"))
    return out.select("date", "store_id", "revenue", "units")


def promotion_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue and share on 'Regular' versus 'Promotion' days.

    The share divides by the total over the (at most two) aggregated rows.
    """
    df = with_revenue(cleaned)
    day_type = F.when(F.col("holiday_or_promo_flag") == 1, F.lit("Promotion")).otherwise(F.lit("Regular"))
    per = df.groupBy(day_type.alias("day_type")).agg(_sum0("revenue").cast("double").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def promotion_lift(cleaned: DataFrame, keys=("product_id",)) -> DataFrame:
    """Mean sales with and without promotion per group, and the lift in percent.

    Means are rounded half-even to 2 dp (0 when a side has no rows); the lift
    uses the rounded means, is rounded to 1 dp and is 0 without a positive base.
    """
    promo = F.col("holiday_or_promo_flag") == 1
    base = ~promo | F.col("holiday_or_promo_flag").isNull()
    per = cleaned.groupBy(*keys).agg(
        F.count_if(promo).alias("promo_rows"), F.count_if(base).alias("base_rows"),
        F.avg(F.when(promo, F.col("units_sold"))).alias("_p"),
        F.avg(F.when(base, F.col("units_sold"))).alias("_b"))
    per = per.withColumns({
        "promo_avg": F.coalesce(half_even("_p", 2), F.lit(0.0)),
        "base_avg": F.coalesce(half_even("_b", 2), F.lit(0.0)),
    })
    return per.withColumn("lift_pct", F.when(F.col("base_avg") > 0, half_even(
        (F.col("promo_avg") - F.col("base_avg")) / F.col("base_avg") * 100, 1)).otherwise(F.lit(0.0))) \
        .drop("_p", "_b")


def inventory_kpis(risk: DataFrame) -> DataFrame:
    cover = F.col("inventory_cover_days")
    bucket = F.col("risk_bucket")
    return risk.agg(
        _sum0("inventory_level").cast("long").alias("total_stock"),
        F.avg(F.when(finite(cover), cover)).alias("mean_cover"),
        F.count_if(bucket == "Critical").alias("critical_rows"),
        F.count_if(bucket == "Warning").alias("warning_rows"),
        F.count_if(bucket == "Overstock").alias("overstock_rows"))


def risk_breakdown(risk: DataFrame) -> DataFrame:
    per = risk.groupBy("risk_bucket").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.withColumn("share", F.col("rows") / total)


def forecast_by_product(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("product_id").agg(
        F.sum("forecast_7_day_demand").alias("total_forecast"),
        F.count(F.lit(1)).alias("forecasts"))


def ranked(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Rank 1..n by ``order``; with ``n`` a top-k (no global sort of the table)."""
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def store_demand(cleaned: DataFrame) -> DataFrame:
    per = cleaned.groupBy("store_id").agg(_sum0("units_sold").cast("long").alias("units"))
    ranks = global_position(per, [F.col("units").desc(), F.col("store_id")], "rank")
    return ranks.select(F.col("rank").cast("int"), "store_id", "units")


def monthly_sales(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("date").isNotNull()).groupBy(
        F.trunc("date", "month").alias("month_start")).agg(
        _sum0("units_sold").cast("long").alias("units"))


def weekly_sales(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("date").isNotNull()).groupBy(
        F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        _sum0("units_sold").cast("long").alias("units"))


def promotion_demand(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("holiday_or_promo_flag").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("units_sold").alias("mean_units"))


def overstocked_products(cleaned: DataFrame, threshold: float = 21.0, n: int = 5) -> DataFrame:
    per = cleaned.groupBy("product_id").agg(F.avg("inventory_level").alias("mean_stock"),
                                            F.avg("units_sold").alias("mean_sales"))
    ratio = (F.when((F.col("mean_sales") == 0) & (F.col("mean_stock") > 0), F.lit(INF))
             .when((F.col("mean_sales") == 0) & (F.col("mean_stock") == 0), F.lit(None))
             .otherwise(F.col("mean_stock") / F.col("mean_sales")))
    per = per.withColumn("ratio", ratio).filter(F.col("ratio") > threshold)
    return ranked(per, [F.col("ratio").desc(), F.col("product_id")], n) \
        .select("rank", "product_id", "mean_stock", "mean_sales", "ratio")


def stockout_frequency(cleaned: DataFrame, n: int = 10) -> DataFrame:
    per = cleaned.groupBy("product_id").agg(
        F.count_if(F.col("units_sold") > F.col("inventory_level")).alias("stockout_days"),
        F.count(F.lit(1)).alias("rows"))
    return ranked(per, [F.col("stockout_days").desc(), F.col("product_id")], n) \
        .select("rank", "product_id", "stockout_days", "rows")


def top_products_revenue(cleaned: DataFrame, n: int = 5) -> DataFrame:
    per = with_revenue(cleaned).groupBy("product_id").agg(
        _sum0("revenue").cast("double").alias("revenue"))
    return ranked(per, [F.col("revenue").desc(), F.col("product_id")], n) \
        .select("rank", "product_id", "revenue")


def top_products_units(cleaned: DataFrame, n: int = 10) -> DataFrame:
    per = cleaned.groupBy("product_id").agg(_sum0("units_sold").cast("long").alias("units"))
    return ranked(per, [F.col("units").desc(), F.col("product_id")], n) \
        .select("rank", "product_id", "units")


def lowest_inventory(cleaned: DataFrame, n: int = 10) -> DataFrame:
    per = cleaned.groupBy("product_id").agg(F.avg("inventory_level").alias("mean_stock"))
    return ranked(per, [F.col("mean_stock"), F.col("product_id")], n) \
        .select("rank", "product_id", "mean_stock")


def top_risks(risk: DataFrame, n: int = 5) -> DataFrame:
    """The n Critical/Warning rows with least cover; the bucket is not an order key."""
    order = [F.col(c) for c in ("inventory_cover_days", "store_id", "product_id", "date",
                                "ingest_seq")]
    rows = risk.filter(F.col("risk_bucket").isin("Critical", "Warning"))
    return ranked(rows, order, n).select(
        "rank", "ingest_seq", "store_id", "product_id", "date", "inventory_cover_days",
        "risk_bucket", "forecast_7_day_demand", "inventory_level")


def risk_matrix(risk: DataFrame) -> DataFrame:
    """Every risk row with its position by cover (+Infinity last).

    The position is a global ordering of the whole table, computed with a
    range-partitioned sort: each sorted partition numbers its rows locally
    and adds the row counts of all earlier partitions (a per-partition
    summary of at most one row per partition), so no task holds the table.
    """
    order = ["inventory_cover_days", "store_id", "product_id", "date", "ingest_seq"]
    cols = ["ingest_seq", "store_id", "product_id", "date", "inventory_cover_days", "risk_bucket"]
    return global_position(risk.select(cols), order, "position").select("position", *cols)


def store_scorecard(cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Per store: sales, revenue, stock-out days and today's risk mix."""
    sales = with_revenue(cleaned).groupBy("store_id").agg(
        _sum0("units_sold").cast("long").alias("units"),
        _sum0("revenue").cast("double").alias("revenue"),
        F.count_if(F.col("units_sold") > F.col("inventory_level")).alias("stockout_days"),
        F.count_distinct("product_id").alias("series"))
    b = F.col("risk_bucket")
    today = daily.groupBy("store_id").agg(
        F.count_if(b == "Critical").alias("critical"), F.count_if(b == "Warning").alias("warning"),
        F.count_if(b == "Normal").alias("normal"), F.count_if(b == "Overstock").alias("overstock"),
        _sum0("recommended_quantity").cast("long").alias("reorder_units"),
        F.count_if(F.col("approval_required")).alias("approvals_needed"))
    out = sales.join(today, "store_id", "left")
    return out.select("store_id", "units", "revenue", "stockout_days", "series", *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        for c in ("critical", "warning", "normal", "overstock", "reorder_units",
                  "approvals_needed")])


def category_risk_summary(latest_risk: DataFrame) -> DataFrame:
    """Today's risk by region and category (NULL category a group of its own)."""
    b = F.col("risk_bucket")
    qty = F.greatest(F.lit(0.0), half_even(F.col("forecast_7_day_demand")
                                           - F.col("inventory_level"), 0)).cast("long")
    return latest_risk.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if(b == "Critical").alias("critical"), F.count_if(b == "Warning").alias("warning"),
        F.count_if(b == "Normal").alias("normal"), F.count_if(b == "Overstock").alias("overstock"),
        F.count_if(F.col("stock_out_risk")).alias("stock_out_flags"),
        _sum0(qty).cast("long").alias("reorder_units"))


def sales_cube(cleaned: DataFrame) -> DataFrame:
    """Units and revenue by region, category and month with every subtotal.

    ``level`` marks rolled-up columns with 1 in (region, category, month)
    order, so a NULL category in the data (digit 0) is told apart from a
    rolled-up one.
    """
    df = with_revenue(cleaned).filter(F.col("date").isNotNull()) \
        .withColumn("month_start", F.trunc("date", "month"))
    cube = df.cube("region", "category", "month_start").agg(
        _sum0("units_sold").cast("long").alias("units"),
        _sum0("revenue").cast("double").alias("revenue"),
        F.grouping("region").alias("_r"), F.grouping("category").alias("_c"),
        F.grouping("month_start").alias("_m"))
    level = F.concat(F.col("_r").cast("string"), F.col("_c").cast("string"),
                     F.col("_m").cast("string"))
    return cube.select(level.alias("level"), "region", "category", "month_start", "units", "revenue")


def price_position(cleaned: DataFrame) -> DataFrame:
    df = cleaned.filter(F.col("price").isNotNull() & F.col("competitor_price").isNotNull()
                        & (F.col("competitor_price") > 0))
    gap = F.lit(100.0) * (F.col("price") - F.col("competitor_price")) / F.col("competitor_price")
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("price").alias("mean_price"),
        F.avg("competitor_price").alias("mean_competitor_price"),
        F.avg(gap).alias("mean_gap_pct"),
        F.count_if(F.col("price") > F.col("competitor_price")).alias("days_above"))


def series_risk_history(risk: DataFrame) -> DataFrame:
    b = F.col("risk_bucket")
    crit_date = F.when(b == "Critical", F.col("date"))
    return risk.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(b == "Critical").alias("critical_days"),
        F.count_if(b == "Warning").alias("warning_days"),
        F.count_if(b == "Normal").alias("normal_days"),
        F.count_if(b == "Overstock").alias("overstock_days"),
        F.count_if(F.col("stock_out_risk")).alias("stock_out_days"),
        F.min(crit_date).alias("first_critical"), F.max(crit_date).alias("last_critical"))


def supplied_forecast_accuracy(cleaned: DataFrame) -> DataFrame:
    """MAE, RMSE, WMAPE and accuracy of the feed's own forecast, per category and overall.

    A ``rollup`` on category yields the per-category rows and the overall row
    in one aggregation; ``grouping`` tells the overall row from a NULL category.
    """
    df = cleaned.filter(F.col("dataset_demand_forecast").isNotNull())
    err = F.col("dataset_demand_forecast") - F.col("units_sold")
    per = df.rollup("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("_mae"), F.sqrt(F.avg(err * err)).alias("_rmse"),
        (F.sum(F.abs(err)) / F.greatest(F.sum(F.abs(F.col("units_sold"))), F.lit(1e-8)))
        .alias("_wmape"),
        F.grouping("category").alias("_all"))
    return per.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("category")).alias("level"),
        "category", "rows",
        half_even("_mae", 3).alias("mae"), half_even("_rmse", 3).alias("rmse"),
        half_even("_wmape", 4).alias("wmape"),
        (F.lit(1.0) - half_even("_wmape", 4)).alias("accuracy"))
