"""Analytical reports over the marts: summaries, extremes, series, correlations, rankings.

Reports read marts that are already aggregated to a state, locality or
brand grain, so their groups are small. Windows are always partitioned by
the report's grouping columns; "pick the highest state" style questions are
answered with ``min``/``max`` over structs instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import exact_quantiles, round_ratio

ANNUAL = ["year", "state", "product"]


def _priced_months(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("price_available")).withColumn("year", F.year("month"))


def _state_year_prices(priced: DataFrame, group: list[str]) -> DataFrame:
    """Per group: median of monthly medians, std dev, mean spread, months, observations, means."""
    stats = priced.groupBy(*group).agg(
        F.round(F.stddev_pop(F.col("median").cast("double")), 3).alias("std_pop"),
        round_ratio(F.sum("spread"), F.count("spread"), 3).alias("spread"),
        F.count_distinct("month").alias("months"),
        F.sum("observations").alias("observations"),
        round_ratio(F.sum("outlets"), F.count("outlets"), 1).alias("mean_outlets"),
        round_ratio(F.sum("localities"), F.count("localities"), 1).alias("mean_localities"),
    )
    medians = exact_quantiles(priced, group, "median", {"median": "0.5"})
    return stats.join(medians, group)


def price_summary_year(mart: DataFrame) -> DataFrame:
    """Annual price summary per state and main product from its priced months."""
    summary = _state_year_prices(_priced_months(mart), ANNUAL)
    return summary.select(
        *ANNUAL,
        F.round("median", 3).cast("decimal(20,3)").alias("median"),
        "std_pop",
        F.col("spread").alias("mean_spread"),
        "months",
        round_ratio(F.col("months") * F.lit(100), F.lit(12), 1).alias("months_pct"),
        "observations",
        "mean_outlets",
        "mean_localities",
    )


INDICATORS = (
    ("PRECO_MEDIANO", "median"),
    ("SPREAD_P90_P10", "spread"),
    ("COLETAS_ANUAIS", "observations"),
)


def indicator_extremes(mart: DataFrame, year: int, product: str) -> DataFrame:
    """Highest and lowest state by median price, mean spread and observations for one year and product."""
    priced = _priced_months(mart).where((F.col("year") == year) & (F.col("product") == product))
    per_state = _state_year_prices(priced, ["state"])
    long = per_state.select(
        "state",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("indicator"), F.col(c).cast("double").alias("value"))
                    for name, c in INDICATORS
                ]
            )
        ).alias("i"),
    ).select("state", "i.indicator", "i.value")
    picked = long.groupBy("indicator").agg(
        F.min(F.struct((-F.col("value")).alias("k"), F.col("state"))).alias("hi"),
        F.min(F.struct(F.col("value").alias("k"), F.col("state"))).alias("lo"),
    )
    return picked.select(
        "indicator",
        F.explode(
            F.array(
                F.struct(
                    F.lit("MAIOR").alias("direction"),
                    F.col("hi.state").alias("state"),
                    (-F.col("hi.k")).alias("value"),
                ),
                F.struct(
                    F.lit("MENOR").alias("direction"),
                    F.col("lo.state").alias("state"),
                    F.col("lo.k").alias("value"),
                ),
            )
        ).alias("e"),
    ).select("indicator", "e.direction", "e.state", "e.value")


def price_top_bottom(mart: DataFrame, year: int, product: str, k: int = 3) -> DataFrame:
    """The k dearest and k cheapest states of one year and product, each state once."""
    priced = _priced_months(mart).where((F.col("year") == year) & (F.col("product") == product))
    per_state = _state_year_prices(priced, ["year", "product", "state"])
    scope = ["year", "product"]
    dear = Window.partitionBy(*scope).orderBy(F.col("median").desc(), F.col("state"))
    cheap = Window.partitionBy(*scope).orderBy(F.col("median").asc(), F.col("state"))
    ranked = per_state.select(
        "state",
        F.round("median", 3).cast("decimal(20,3)").alias("median"),
        "spread",
        "months",
        "observations",
        "mean_outlets",
        F.row_number().over(dear).cast("int").alias("dear_rank"),
        F.row_number().over(cheap).cast("int").alias("cheap_rank"),
    )
    return ranked.where((F.col("dear_rank") <= k) | (F.col("cheap_rank") <= k))


def market_series(mart: DataFrame) -> DataFrame:
    """Monthly series per product and state of volume, concentration and price."""
    rows = mart.where(F.col("volume_available") | F.col("price_available"))
    return rows.select(
        "month",
        "state",
        "product",
        F.round("net_volume", 0).cast("decimal(31,0)").alias("net_volume"),
        "positive_sellers",
        F.round("hhi", 0).alias("hhi"),
        F.round("top3_share", 2).alias("top3_share"),
        "leader_company",
        F.round("median", 3).cast("decimal(20,3)").alias("median"),
        F.round("spread", 3).cast("decimal(21,3)").alias("spread"),
        "outlets",
        "localities",
    )


def _guarded_corr(x: F.Column, y: F.Column) -> F.Column:
    """Pearson correlation over rows where both are finite; null for < 2 rows or a constant side."""
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs = F.when(ok, x)
    ys = F.when(ok, y)
    defined = (
        (F.count(xs) >= 2)
        & (F.max(xs) != F.min(xs))
        & (F.max(ys) != F.min(ys))
    )
    # Population covariance over the product of population deviations; a
    # zero deviation gives null rather than an error under ANSI mode.
    pearson = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return F.when(defined, F.round(pearson, 4))


def price_correlations(mart: DataFrame) -> DataFrame:
    """Per year and main product, correlations of median price with log volume, HHI and top three."""
    rows = mart.where(F.col("volume_available") & F.col("price_available")).withColumn(
        "year", F.year("month")
    )
    median = F.col("median").cast("double")
    one_plus = F.lit(1.0) + F.col("net_volume").cast("double")
    log_volume = F.when(one_plus > 0, F.ln(one_plus))
    return rows.groupBy("year", "product").agg(
        F.count(F.lit(1)).alias("markets"),
        _guarded_corr(median, log_volume).alias("corr_volume"),
        _guarded_corr(median, F.col("hhi")).alias("corr_hhi"),
        _guarded_corr(median, F.col("top3_share")).alias("corr_top3"),
    )


def reconciliation_report(reconciliation: DataFrame) -> DataFrame:
    """The reconciliation, rounded, largest absolute difference first within year and group."""
    order = Window.partitionBy("year", "reconciliation_group").orderBy(
        F.abs("diff_pct").desc_nulls_last(), F.col("state")
    )
    return reconciliation.select(
        "year",
        "reconciliation_group",
        F.row_number().over(order).cast("int").alias("position"),
        "state",
        F.round("seller_volume", 0).cast("decimal(31,0)").alias("seller_volume"),
        F.round("locality_volume", 0).cast("decimal(31,0)").alias("locality_volume"),
        F.round("diff", 0).cast("decimal(32,0)").alias("diff"),
        F.round("diff_pct", 3).alias("diff_pct"),
        "months",
        "status",
    )


def coverage_rollup(coverage: DataFrame) -> DataFrame:
    """National survey coverage per year and main product as a ratio of summed counts."""
    sums = coverage.groupBy("year", "product").agg(
        F.sum("with_sales").alias("with_sales"),
        F.sum("with_price").alias("with_price"),
        F.sum("publishable").alias("publishable"),
    )
    return sums.select(
        "year",
        "product",
        "with_sales",
        "with_price",
        "publishable",
        round_ratio(F.col("with_price") * F.lit(100), F.col("with_sales"), 2).alias("coverage_pct"),
    )


def comparable_localities(locality_mart: DataFrame, localities: DataFrame) -> DataFrame:
    """Publishable localities with name and figures, dearest first within year, product and state."""
    names = localities.select(
        F.col("code").alias("locality_code"), "state", "name"
    )
    rows = locality_mart.where(F.col("publishable")).join(names, ["locality_code", "state"], "inner")
    order = Window.partitionBy("year", "product", "state").orderBy(
        F.col("median").desc(), F.col("locality_code")
    )
    return rows.select(
        "year",
        "product",
        "state",
        "locality_code",
        F.row_number().over(order).cast("int").alias("position"),
        "name",
        F.round("volume", 0).cast("decimal(21,0)").alias("volume_l"),
        F.round("median", 3).cast("decimal(20,3)").alias("median"),
        F.round("relative_index", 3).alias("relative_index"),
        "weeks",
        "outlets",
    )


def top_brands(network: DataFrame, k: int = 10) -> DataFrame:
    """Top k brands per registry snapshot and state by stations, with rounded share."""
    scope = ["snapshot_date", "state"]
    order = Window.partitionBy(*scope).orderBy(F.col("outlets").desc(), F.col("brand"))
    total = F.sum("outlets").over(Window.partitionBy(*scope))
    ranked = network.select(
        *scope,
        "brand",
        "outlets",
        F.row_number().over(order).cast("int").alias("rank"),
        total.alias("_total"),
    )
    return ranked.where(F.col("rank") <= k).select(
        *scope,
        "rank",
        "brand",
        "outlets",
        round_ratio(F.col("outlets") * F.lit(100), F.col("_total"), 2).alias("share_pct"),
    )


def price_quartile_report(locality_year: DataFrame) -> DataFrame:
    """How far apart the localities of one state price a product in a year.

    Per (state, product, year), the exact lower quartiles of the annual median
    prices of the localities with sufficient survey coverage, their range, the
    interquartile range and that range relative to the state's middle
    locality. Quartiles count per distinct median, so a state with thousands
    of localities still spreads its rows across tasks.
    """
    scope = ["state", "product", "year"]
    covered = locality_year.where(F.col("sufficient"))
    counts = covered.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("localities"),
        F.min("median").alias("lowest_median"),
        F.max("median").alias("highest_median"),
    )
    quartiles = exact_quantiles(covered, scope, "median", {"q1": "0.25", "q2": "0.5", "q3": "0.75"})
    return counts.join(quartiles, scope).select(
        *scope,
        "localities",
        "lowest_median",
        "q1",
        F.col("q2").alias("median_of_medians"),
        "q3",
        "highest_median",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        round_ratio(F.col("q3") - F.col("q1"), F.col("q2"), 4).alias("relative_iqr"),
    )
