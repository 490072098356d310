"""Price statistics: eligible observations, weekly, annual and monthly figures, outliers.

Quantiles are the exact lower quantiles Q(p) (least v with at least p x n
values <= v), computed by :func:`fuellake.functions.exact_quantiles`, which
counts per distinct price and so stays cheap for a locality that holds a
large share of all observations. ``price_weekly_approx`` offers Spark's
bounded-error sketch instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import UNBRANDED_LABEL, clean_text, exact_quantiles, round_ratio
from fuellake.operators.keys import spread_by_key
from fuellake.operators.references import UNMAPPED

WEEK = ["locality_code", "state", "product", "year", "week_start", "week"]
LOCALITY_YEAR = ["locality_code", "state", "product", "year"]
STATE_MONTH = ["state", "month_start", "product"]


def _fit_for_statistics(prices: DataFrame) -> DataFrame:
    return prices.where(
        F.col("price_valid")
        & F.col("locality_matched")
        & (F.col("product") != UNMAPPED)
        & F.col("is_survivor")
    )


def price_eligible(prices: DataFrame) -> DataFrame:
    """Observations fit for statistics: valid, matched, mapped and the survivor of their key."""
    return _fit_for_statistics(prices).select(
        "locality_code",
        "state",
        "product",
        "is_main",
        "tax_id",
        "label",
        "observed_on",
        "year",
        "month",
        "week_start",
        "week",
        "price",
    )


def _mean(c: str) -> F.Column:
    """Arithmetic mean as a double, from the exact decimal sum."""
    return F.sum(c).cast("double") / F.count(c)


def price_weekly(eligible: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Weekly statistics per locality and product; a week across New Year gives two rows.

    The rows are shuffled once, by cell, and ranked there by price: a cell holds the
    observations of one locality, product and week, a small part of any locality's.
    ``n_rows``, about the number of observations, decides how many tasks rank them.
    """
    cell = Window.partitionBy(*WEEK)
    whole = cell.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    priced = eligible.where("price IS NOT NULL").select(*WEEK, "tax_id", "price")
    ranked = spread_by_key(priced, WEEK, n_rows).select(
        "*",
        F.row_number().over(cell.orderBy("price")).alias("_rank"),
        F.count(F.lit(1)).over(whole).alias("_rows"),
    )

    def quantile(p: str) -> F.Column:
        return F.min(F.when(F.col("_rank") >= F.col("_rows") * F.lit(Decimal(p)), F.col("price")))

    return ranked.groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("tax_id").alias("outlets"),
        quantile("0.5").alias("median"),
        _mean("price").alias("mean"),
        quantile("0.1").alias("p10"),
        quantile("0.9").alias("p90"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.stddev_pop(F.col("price").cast("double")).alias("std_pop"),
    ).withColumns({"spread_p90_p10": F.col("p90") - F.col("p10"), "value_range": F.col("max") - F.col("min")})


def price_weekly_approx(eligible: DataFrame, accuracy: int = 10000, n_rows: int | None = None) -> DataFrame:
    """Weekly median and deciles from Spark's quantile sketch, with exact counts.

    The sketch bounds the rank error by about n / accuracy and needs no
    second pass over the observations. ``n_rows``, about their number, decides how
    many tasks hold the sketches.
    """
    return spread_by_key(eligible.select(*WEEK, "price"), WEEK, n_rows).groupBy(*WEEK).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("price", [0.5, 0.1, 0.9], accuracy).alias("_q"),
    ).select(
        *WEEK,
        "observations",
        F.col("_q")[0].alias("median"),
        F.col("_q")[1].alias("p10"),
        F.col("_q")[2].alias("p90"),
    )


def price_locality_year(
    weekly: DataFrame, eligible: DataFrame, min_outlets: int = 3, min_weeks: int = 4
) -> DataFrame:
    """Annual price per locality and product from its weekly medians, with a relative index.

    Outlets are counted on the observations, not summed over weeks. The
    benchmark is the median of the annual medians of all localities of the
    same state, product and year, thinly covered ones included.
    """
    # A year has 54 weeks at most, so their medians fit into one list per row.
    in_order = F.sort_array(F.collect_list("median"))
    annual = weekly.groupBy(*LOCALITY_YEAR).agg(
        F.get(in_order, F.ceil(F.count("median") / 2).cast("int") - 1).alias("median"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("observations").alias("observations"),
        _mean("median").alias("mean"),
        F.stddev_pop(F.col("median").cast("double")).alias("std_pop"),
        _mean("spread_p90_p10").alias("mean_spread"),
    )
    outlets = eligible.groupBy(*LOCALITY_YEAR).agg(F.count_distinct("tax_id").alias("outlets"))
    cells = annual.where("median IS NOT NULL").join(outlets, LOCALITY_YEAR, "left")
    # One row per locality: ranking them by a window leaves the weekly figures to be computed once.
    peers = Window.partitionBy("state", "product", "year")
    ranked = cells.withColumns(
        {"_rank": F.row_number().over(peers.orderBy("median")), "_peers": F.count(F.lit(1)).over(peers)}
    )
    upper_half = F.when(F.col("_rank") * 2 >= F.col("_peers"), F.col("median"))
    return ranked.withColumn("benchmark", F.min(upper_half).over(peers)).select(
        *LOCALITY_YEAR,
        "weeks",
        "observations",
        "outlets",
        "median",
        "mean",
        "std_pop",
        "mean_spread",
        ((F.col("outlets") >= min_outlets) & (F.col("weeks") >= min_weeks)).alias("sufficient"),
        "benchmark",
        F.when(
            F.col("benchmark") > 0, F.col("median").cast("double") / F.col("benchmark").cast("double")
        ).alias("relative_index"),
    )


def price_state_month(eligible: DataFrame) -> DataFrame:
    """Monthly statistics per state and main product from the eligible observations."""
    main = eligible.where(F.coalesce(F.col("is_main"), F.lit(False))).withColumn(
        "month_start", F.trunc("observed_on", "month")
    )
    stats = main.groupBy(*STATE_MONTH).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("tax_id").alias("outlets"),
        F.count_distinct("locality_code").alias("localities"),
        _mean("price").alias("mean"),
    )
    quantiles = exact_quantiles(main, STATE_MONTH, "price", {"median": "0.5", "p10": "0.1", "p90": "0.9"})
    return stats.join(quantiles, STATE_MONTH).select(
        *STATE_MONTH,
        "observations",
        "outlets",
        "localities",
        "median",
        "mean",
        "p10",
        "p90",
        (F.col("p90") - F.col("p10")).alias("spread"),
    )


def price_outliers(
    eligible: DataFrame, factor: Decimal = Decimal("1.5"), n_rows: int | None = None
) -> DataFrame:
    """Every eligible observation with its cell's quartile fences and an outlier flag.

    Fences are p25 - k x IQR and p75 + k x IQR per (locality, product, year),
    compared in exact decimals, so a price on a fence is not an outlier. The
    fence table has one row per cell and joins back to the observations by a hash of
    the fences, so that the observations aren't sorted. ``n_rows``, about their
    number, decides how many tasks find the quartiles.
    """
    cell = ["locality_code", "product", "year"]
    quartiles = exact_quantiles(eligible, cell, "price", {"p25": "0.25", "p75": "0.75"}, n_rows)
    k = F.lit(Decimal(str(factor)))
    fences = quartiles.select(
        *cell,
        "p25",
        "p75",
        (F.col("p75") - F.col("p25")).alias("iqr"),
    ).select(
        *cell,
        "p25",
        "p75",
        "iqr",
        (F.col("p25") - k * F.col("iqr")).alias("lower"),
        (F.col("p75") + k * F.col("iqr")).alias("upper"),
    )
    joined = eligible.join(fences.hint("shuffle_hash"), cell, "inner")
    return joined.select(
        "tax_id",
        "label",
        "observed_on",
        "locality_code",
        "product",
        "year",
        "price",
        F.col("p25").cast("double").alias("p25"),
        F.col("p75").cast("double").alias("p75"),
        F.col("iqr").cast("double").alias("iqr"),
        F.col("lower").cast("double").alias("lower"),
        F.col("upper").cast("double").alias("upper"),
        ((F.col("price") < F.col("lower")) | (F.col("price") > F.col("upper"))).alias("is_outlier"),
    )


def brand_price_gap(prices: DataFrame) -> DataFrame:
    """Unbranded stations against branded ones, per state, month and main product.

    Eligible observations of a main product are split by the station's brand
    as surveyed: the unbranded label on one side, any other brand on the
    other; rows whose brand is null or blank are left out. Each side gets its count,
    outlets and exact lower median; ``gap`` is the unbranded median minus the
    branded one and ``relative_gap`` that gap over the branded median. A month
    with one side only keeps its row, with the other side empty.
    """
    sides = (
        _fit_for_statistics(prices)
        .where(F.coalesce(F.col("is_main"), F.lit(False)) & (clean_text("bandeira") != F.lit("")))
        .select(
            "state",
            F.trunc("observed_on", "month").alias("month_start"),
            "product",
            "tax_id",
            "price",
            (clean_text("bandeira") == UNBRANDED_LABEL).alias("unbranded"),
        )
    )
    cell = [*STATE_MONTH, "unbranded"]
    stats = sides.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("tax_id").alias("outlets"),
    )
    medians = exact_quantiles(sides, cell, "price", {"median": "0.5"})
    per_side = stats.join(medians, cell)

    def side(unbranded: bool, name: str) -> F.Column:
        return F.max(F.when(F.col("unbranded") == F.lit(unbranded), F.col(name)))

    wide = per_side.groupBy(*STATE_MONTH).agg(
        side(True, "observations").alias("unbranded_observations"),
        side(True, "outlets").alias("unbranded_outlets"),
        side(True, "median").alias("unbranded_median"),
        side(False, "observations").alias("branded_observations"),
        side(False, "outlets").alias("branded_outlets"),
        side(False, "median").alias("branded_median"),
    )
    gap = F.col("unbranded_median") - F.col("branded_median")
    return wide.select(
        *STATE_MONTH,
        "unbranded_observations",
        "unbranded_outlets",
        "unbranded_median",
        "branded_observations",
        "branded_outlets",
        "branded_median",
        gap.alias("gap"),
        round_ratio(gap, F.col("branded_median"), 4).alias("relative_gap"),
    )


def ethanol_parity(eligible: DataFrame, parity: Decimal = Decimal("0.7")) -> DataFrame:
    """How often ethanol was the cheaper fuel to drive on, per state and month.

    Ethanol takes a car about 70 % as far as gasoline, so it pays while its price is
    at most ``parity`` times that of gasoline. Both prices must come from the same
    station and day; of several prices of one product the least counts.
    ``median_ratio`` is the lower median of ethanol over gasoline price.
    """

    def least_price(product: str) -> F.Column:
        return F.min(F.when(F.col("product") == product, F.col("price")))

    pairs = (
        eligible.where((F.length("tax_id") == 14) & F.col("product").isin("ETHANOL_HYD", "GASOLINE_C"))
        .groupBy("state", "tax_id", "observed_on")
        .agg(least_price("ETHANOL_HYD").alias("ethanol"), least_price("GASOLINE_C").alias("gasoline"))
        .where("ethanol IS NOT NULL AND gasoline IS NOT NULL")
        .select(
            "state",
            F.trunc("observed_on", "month").alias("month"),
            "tax_id",
            (F.col("ethanol") <= F.col("gasoline") * F.lit(parity)).alias("pays"),
            (F.col("ethanol").cast("double") / F.col("gasoline").cast("double")).alias("ratio"),
        )
    )
    cell = ["state", "month"]
    counts = pairs.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("tax_id").alias("outlets"),
        F.count_if("pays").alias("ethanol_pays"),
    )
    medians = exact_quantiles(pairs, cell, "ratio", {"median_ratio": "0.5"})
    share = F.lit(100.0) * F.col("ethanol_pays") / F.col("pairs")
    return counts.join(medians, cell).select(
        *cell, "pairs", "outlets", "ethanol_pays", share.alias("ethanol_pays_pct"), "median_ratio"
    )


def matched_price_index(eligible: DataFrame) -> DataFrame:
    """Monthly price index per state and main product from stations surveyed in both months.

    ``change`` is the geometric mean of the price ratios of the ``matched`` stations,
    each with its mean price of the month, against the latest earlier month that has
    prices. ``index`` chains the changes from 100. Where no station matches, as in
    the first month, it starts at 100 again; ``base_month`` is the month of that start.
    """
    market = ["state", "product"]
    stations = (
        eligible.where(F.coalesce("is_main", F.lit(False)) & (F.length("tax_id") == 14))
        .groupBy(*market, "tax_id", F.trunc("observed_on", "month").alias("month"))
        .agg(_mean("price").alias("price"))
    )
    # One row per market and month.
    in_order = Window.partitionBy(*market).orderBy("month")
    months = stations.select(*market, "month").distinct().withColumn("before", F.lag("month").over(in_order))
    earlier = stations.select(*market, "tax_id", F.col("month").alias("before"), F.col("price").alias("price_before"))
    changes = (
        stations.join(months.where("before IS NOT NULL"), [*market, "month"])
        .join(earlier, [*market, "tax_id", "before"])
        .groupBy(*market, "month")
        .agg(F.count(F.lit(1)).alias("matched"), F.avg(F.ln(F.col("price") / F.col("price_before"))).alias("log_change"))
    )
    chained = months.join(changes, [*market, "month"], "left").withColumn(
        "start", F.max(F.when(F.col("log_change").isNull(), F.col("month"))).over(in_order)
    )
    since_start = Window.partitionBy(*market, "start").orderBy("month")
    return chained.select(
        *market,
        "month",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.exp("log_change").alias("change"),
        (F.lit(100.0) * F.exp(F.coalesce(F.sum("log_change").over(since_start), F.lit(0.0)))).alias("index"),
        F.col("start").alias("base_month"),
    )
