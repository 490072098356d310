"""Marts that put sources side by side, each aggregated to a shared grain first."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import is_state_code
from fuellake.operators.market import MARKET
from fuellake.operators.references import UNMAPPED

NO_BASE = "SEM_BASE_COMPARAVEL"
INCOMPLETE = "PERIODO_INCOMPLETO"
COMPATIBLE = "COMPATIVEL"
DIVERGENT = "DIVERGENCIA_DE_ESCOPO"


def mart_state_month(
    totals: DataFrame, state_prices: DataFrame, concentration: DataFrame
) -> DataFrame:
    """Every market with volume or price: totals, price statistics and concentration."""
    prices = state_prices.withColumnRenamed("month_start", "month")
    both = totals.join(prices, MARKET, "full")
    conc = concentration.select(
        *MARKET, "hhi", "top3_share", "leader_company", "leader_share", "band"
    )
    return both.join(conc, MARKET, "left").select(
        *MARKET,
        "net_volume",
        "positive_volume",
        "positive_sellers",
        "negative_rows",
        "observations",
        "outlets",
        "localities",
        "median",
        "mean",
        "p10",
        "p90",
        "spread",
        "hhi",
        "top3_share",
        "leader_company",
        "leader_share",
        "band",
        F.col("net_volume").isNotNull().alias("volume_available"),
        F.col("median").isNotNull().alias("price_available"),
    )


def main_products(products: DataFrame) -> DataFrame:
    """Conformed products flagged as main, one row each."""
    return products.where(F.coalesce(F.col("is_main"), F.lit(False))).select("product")


def mart_locality_year(
    sales: DataFrame, annual_prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Main-product sales and annual prices per (locality code, product, year), full outer.

    Repeated sales of a cell are reduced to the row of the least source file,
    then the least volume. A cell is publishable with sales, a price and
    sufficient survey coverage.
    """
    main = main_products(products)
    sales_side = (
        sales.where(F.col("volume_valid"))
        .join(main, "product", "left_semi")
        .groupBy("code", "product", "year")
        .agg(F.min(F.struct("source_file", "volume", "state")).alias("_s"))
        .select(
            F.col("code").alias("locality_code"),
            "product",
            "year",
            F.col("_s.state").alias("_sales_state"),
            F.col("_s.volume").alias("volume"),
        )
    )
    price_side = annual_prices.join(main, "product", "left_semi").select(
        "locality_code",
        "product",
        "year",
        F.col("state").alias("_price_state"),
        "median",
        "relative_index",
        "std_pop",
        "mean_spread",
        "weeks",
        "outlets",
        "observations",
        "sufficient",
    )
    joined = sales_side.join(price_side, ["locality_code", "product", "year"], "full")
    sufficient = F.coalesce(F.col("sufficient"), F.lit(False))
    has_price = F.col("median").isNotNull()
    has_sales = F.col("volume").isNotNull()
    return joined.select(
        "locality_code",
        "product",
        "year",
        F.coalesce("_sales_state", "_price_state").alias("state"),
        "volume",
        "median",
        "relative_index",
        "std_pop",
        "mean_spread",
        "weeks",
        "outlets",
        "observations",
        sufficient.alias("sufficient"),
        has_price.alias("has_price"),
        has_sales.alias("has_sales"),
        (has_price & has_sales & sufficient).alias("publishable"),
    )


def survey_coverage(locality_mart: DataFrame) -> DataFrame:
    """Localities with sales, with price and publishable per (state, year, product).

    Price-only localities count in ``with_price``, so coverage can pass 100%.
    """
    counts = locality_mart.groupBy("state", "year", "product").agg(
        F.count_if("has_sales").alias("with_sales"),
        F.count_if("has_price").alias("with_price"),
        F.count_if("publishable").alias("publishable"),
    )
    return counts.select(
        "state",
        "year",
        "product",
        "with_sales",
        "with_price",
        "publishable",
        (F.col("with_price") > 0).alias("any_price"),
        (F.col("publishable") > 0).alias("any_publishable"),
        F.when(
            F.col("with_sales") != 0,
            F.lit(100.0) * F.col("with_price") / F.col("with_sales"),
        ).alias("coverage_pct"),
    )


def volume_reconciliation(
    volumes: DataFrame,
    sales: DataFrame,
    full_year_months: int = 12,
    tolerance_pct: Decimal = Decimal("1"),
) -> DataFrame:
    """Annual seller volumes against annual locality sales per (year, state, group).

    Every seller row with a valid state, a volume and a reconciliation group
    counts, main product or not; locality sales are summed with their repeats.
    The status takes the first match: a side missing, too few months, within
    the tolerance (judged exactly), else divergent, so 0 against 0 diverges.
    """
    key = ["year", "state", "reconciliation_group"]
    seller = (
        volumes.where(
            F.col("state_valid")
            & F.col("volume_present")
            & (F.col("reconciliation_group") != UNMAPPED)
        )
        .groupBy(*key)
        .agg(
            F.sum("volume").alias("seller_volume"),
            F.count_distinct("month").alias("months"),
        )
    )
    locality = (
        sales.where(F.col("volume_valid") & (F.col("reconciliation_group") != UNMAPPED))
        .groupBy(*key)
        .agg(F.sum("volume").alias("locality_volume"))
    )
    joined = seller.join(locality, key, "full")
    diff = F.col("seller_volume") - F.col("locality_volume")
    within = F.abs(diff) * F.lit(100) <= F.lit(tolerance_pct) * F.abs(F.col("locality_volume"))
    status = (
        F.when(F.col("seller_volume").isNull() | F.col("locality_volume").isNull(), F.lit(NO_BASE))
        .when(F.col("months") < full_year_months, F.lit(INCOMPLETE))
        .when((F.col("locality_volume") != 0) & within, F.lit(COMPATIBLE))
        .otherwise(F.lit(DIVERGENT))
    )
    return joined.select(
        *key,
        "seller_volume",
        "locality_volume",
        "months",
        diff.alias("diff"),
        F.when(
            F.col("locality_volume") != 0,
            F.lit(100.0) * diff.cast("double") / F.col("locality_volume").cast("double"),
        ).alias("diff_pct"),
        status.alias("status"),
    )


def brand_network(outlets: DataFrame) -> DataFrame:
    """Distinct stations per (snapshot, state, brand) and their share of the state."""
    counts = (
        outlets.where(is_state_code("state"))
        .groupBy("snapshot_date", "state", "brand")
        .agg(F.count_distinct("tax_id").alias("outlets"))
    )
    state_total = F.sum("outlets").over(Window.partitionBy("snapshot_date", "state"))
    return counts.select(
        "snapshot_date",
        "state",
        "brand",
        "outlets",
        (F.lit(100.0) * F.col("outlets") / state_total).alias("share_pct"),
    )


STAGE_ORDER = (
    "raw_prices",
    "raw_seller_volumes",
    "silver_prices",
    "silver_locality_sales",
    "silver_seller_volumes",
    "mart_state_month",
    "mart_locality_year",
)


def stage_counts(stages: Mapping[str, DataFrame], batch_id: str, run_at: datetime) -> DataFrame:
    """Row counts of the named stages, stamped with the batch and run time.

    Each stage contributes one partially aggregated count; nothing is
    collected on the driver.
    """
    rows = None
    for name, df in stages.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("stage"),
            "rows",
            F.lit(batch_id).alias("batch_id"),
            F.lit(run_at).cast("timestamp").alias("run_at"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
