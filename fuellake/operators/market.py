"""Seller volumes, market shares and concentration.

A market is one (month, state, product). Each source is aggregated to the
market-seller grain first; shares and ranks then work on one row per seller
of a market, a group bounded by the number of sellers, never by raw rows.
Concentration bands are judged on exact decimal arithmetic, cross-multiplied,
so no float rounding moves a market across a band limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import round_ratio
from fuellake.operators.keys import lookup_join

MARKET = ["month", "state", "product"]
# Type of summed volumes: 30 digits hold any national total in litres.
VOLUME_SUM = "decimal(30,3)"
# Type of summed volumes rounded to whole litres.
ROUNDED_VOLUME = "decimal(31,0)"
LOW_BAND = "BAIXA_CONCENTRACAO"
MODERATE_BAND = "CONCENTRACAO_MODERADA"
HIGH_BAND = "ALTA_CONCENTRACAO"


def seller_volume(volumes: DataFrame, sellers: DataFrame) -> DataFrame:
    """Net volume per market and seller from valid rows of mapped main products.

    Negative adjustments and repeated rows are summed, not removed.
    """
    valid = volumes.where(
        F.col("state_valid")
        & F.col("seller_present")
        & F.col("volume_present")
        & F.coalesce(F.col("is_main"), F.lit(False))
    )
    grouped = valid.groupBy(*MARKET, "seller_key").agg(
        F.sum("volume").alias("volume_l"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("negative").alias("negative_rows"),
        F.count_if("is_duplicate").alias("duplicate_rows"),
    )
    names = sellers.select(
        F.col("seller_key").alias("_s_key"), "company", "company_group"
    )
    joined = lookup_join(grouped, names, grouped["seller_key"] == names["_s_key"], "left")
    return joined.select(
        *MARKET,
        "seller_key",
        "volume_l",
        (F.col("volume_l") / F.lit(1000)).cast("double").alias("volume_m3"),
        "rows",
        "negative_rows",
        "duplicate_rows",
        "company",
        "company_group",
    )


def market_totals(seller_rows: DataFrame) -> DataFrame:
    """Per market: net volume, positive seller total and count, negative adjustments."""
    positive = F.col("volume_l") > 0
    return seller_rows.groupBy(*MARKET).agg(
        F.sum("volume_l").cast(VOLUME_SUM).alias("net_volume"),
        F.sum(F.when(positive, F.col("volume_l"))).cast(VOLUME_SUM).alias("positive_volume"),
        F.count_if(positive).alias("positive_sellers"),
        F.sum("negative_rows").alias("negative_rows"),
    )


def _pct(part: Column, whole: Column) -> Column:
    """100 x part / whole in double precision from exact decimal sums; a part of the whole never exceeds 100."""
    percent = F.lit(100.0) * part.cast("double") / whole.cast("double")
    return F.when(part <= whole, F.least(percent, F.lit(100.0))).otherwise(percent)


def ranked_shares(
    rows: DataFrame,
    group: Sequence[str],
    entity: str,
    volume: str = "volume_l",
) -> DataFrame:
    """Share of each entity in its group (100 x volume / group total) and its rank.

    Rank 1 is the largest volume, ties by entity ascending, with no shared or
    skipped ranks. Adds ``_total`` (the group's exact decimal total), ``share``
    (double) and ``rank``. Windows here span one group of entities, a size
    bounded by the number of sellers in a market.
    """
    whole = Window.partitionBy(*group)
    order = Window.partitionBy(*group).orderBy(F.col(volume).desc(), F.col(entity).asc())
    return (
        rows.withColumn("_total", F.sum(volume).over(whole))
        .withColumn("share", _pct(F.col(volume), F.col("_total")))
        .withColumn("rank", F.row_number().over(order))
    )


def market_share(seller_rows: DataFrame) -> DataFrame:
    """Share and rank of every seller with a positive monthly balance in its market."""
    positive = seller_rows.where(F.col("volume_l") > 0)
    ranked = ranked_shares(positive, MARKET, "seller_key")
    return ranked.select(
        *MARKET,
        "seller_key",
        "company",
        "company_group",
        "volume_l",
        "share",
        F.col("rank").cast("int").alias("rank"),
    )


def _hhi(sum_sq: Column, total: Column, entities: Column) -> Column:
    """10000 x sum_sq / total^2 in double precision, kept within its exact bounds.

    The exact value lies in [10000 / entities, 10000]; clamping removes the
    last-bit float error that could otherwise put it just outside.
    """
    raw = F.lit(10000.0) * sum_sq.cast("double") / F.pow(total.cast("double"), 2)
    return F.least(F.lit(10000.0), F.greatest(F.lit(10000.0) / entities, raw))


def hhi_band(sum_sq: Column, total: Column, moderate: int, high: int) -> Column:
    """HHI band judged exactly: 10000 x sum_sq / total^2 against the limits."""
    scaled = sum_sq * F.lit(10000)
    squared = total * total
    return (
        F.when(scaled < squared * F.lit(moderate), F.lit(LOW_BAND))
        .when(scaled < squared * F.lit(high), F.lit(MODERATE_BAND))
        .otherwise(F.lit(HIGH_BAND))
    )


def concentration(
    shares: DataFrame,
    group: Sequence[str],
    entity_name: str,
    volume: str,
    moderate: int,
    high: int,
    top_n: int,
) -> DataFrame:
    """Per group: entities, HHI, top-n share, leader and its share, band.

    ``shares`` is the output of :func:`ranked_shares`. Sums of squares use
    exact decimals; HHI itself is returned as a double.
    """
    v = F.col(volume)
    agg = shares.groupBy(*group).agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum(v * v).alias("_sum_sq"),
        F.max("_total").alias("_total"),
        F.sum(F.when(F.col("rank") <= top_n, v)).alias("_top"),
        F.min_by(F.col(entity_name), F.col("rank")).alias("leader"),
        F.min_by(v, F.col("rank")).alias("_leader_v"),
    )
    total = F.col("_total")
    return agg.select(
        *group,
        "entities",
        _hhi(F.col("_sum_sq"), total, F.col("entities")).alias("hhi"),
        _pct(F.col("_top"), total).alias("top_share"),
        "leader",
        _pct(F.col("_leader_v"), total).alias("leader_share"),
        hhi_band(F.col("_sum_sq"), total, moderate, high).alias("band"),
        "_sum_sq",
        "_total",
        "_top",
        "_leader_v",
    )


def market_concentration(
    shares: DataFrame, moderate: int = 1500, high: int = 2500, top_n: int = 3
) -> DataFrame:
    """Concentration of every market with at least one positive seller."""
    ranked = shares.withColumn("_total", F.sum("volume_l").over(Window.partitionBy(*MARKET)))
    c = concentration(ranked, MARKET, "company", "volume_l", moderate, high, top_n)
    return c.select(
        *MARKET,
        F.col("entities").alias("sellers"),
        "hhi",
        F.col("top_share").alias("top3_share"),
        F.col("leader").alias("leader_company"),
        "leader_share",
        "band",
    )


def groups_of_sellers(shares: DataFrame, company_groups: DataFrame) -> DataFrame:
    """``company_group`` of each seller in each month, by the classification valid on the month's first day.

    ``company_groups`` has ``seller_key``, ``company_group``, ``valid_from`` and ``valid_to``;
    a null date is open. Of several valid rows the latest counts, then the least name.
    """
    rows = company_groups.where(F.col("company_group").isNotNull())
    valid = (F.coalesce(F.col("valid_from") <= F.col("month"), F.lit(True))) & (
        F.coalesce(F.col("valid_to") >= F.col("month"), F.lit(True))
    )
    latest = F.struct(F.col("valid_from").isNull(), -F.unix_date("valid_from"), F.col("company_group").alias("name"))
    months = shares.select("seller_key", "month").distinct()
    return months.join(rows, "seller_key").where(valid).groupBy("seller_key", "month").agg(
        F.min(latest)["name"].alias("company_group")
    )


def group_concentration(shares: DataFrame, company_groups: DataFrame) -> DataFrame:
    """Concentration of every market by economic group beside that by seller.

    Sellers of one group (see ``groups_of_sellers``) count as one; a seller without a
    group stands for itself under its key. The gap between the two HHI is what common
    ownership adds.
    """
    classified = shares.drop("company_group").join(
        groups_of_sellers(shares, company_groups), ["seller_key", "month"], "left"
    )
    group = F.coalesce("company_group", "seller_key").alias("group")
    volumes = classified.groupBy(*MARKET, group, F.col("company_group").isNull().alias("alone")).agg(
        F.sum("volume_l").cast(VOLUME_SUM).alias("v")
    )
    v, total = F.col("v"), F.col("total")
    by_group = volumes.groupBy(*MARKET).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(v.cast("double") * v.cast("double")).alias("squares"),
        F.sum("v").alias("total"),
        F.min(F.struct((-v).alias("less"), F.col("group"))).alias("leader"),
    )
    by_seller = market_concentration(shares).select(*MARKET, F.col("hhi").alias("seller_hhi"))
    return by_group.join(by_seller, MARKET).select(
        *MARKET,
        "groups",
        _hhi(F.col("squares"), total, F.col("groups")).alias("group_hhi"),
        "seller_hhi",
        F.col("leader.group").alias("leader_group"),
        _pct(-F.col("leader.less"), total).alias("leader_share"),
    )


def _positive_company_volumes(seller_rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positive monthly seller balances summed per group and company.

    A seller's negative months are left out before the sum, so a +10 January
    and a -4 February give 10.
    """
    rows = seller_rows.where(F.col("volume_l") > 0)
    if "year" in group:
        rows = rows.withColumn("year", F.year("month"))
    return rows.groupBy(*group, "company", "company_group").agg(
        F.sum("volume_l").cast(VOLUME_SUM).alias("volume")
    )


def top_companies(seller_rows: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Top k companies per group by positive volume, with rounded volume and share."""
    volumes = _positive_company_volumes(seller_rows, group)
    ranked = ranked_shares(volumes, group, "company", "volume")
    return ranked.where(F.col("rank") <= k).select(
        *group,
        F.col("rank").cast("int").alias("rank"),
        "company",
        "company_group",
        F.round("volume", 0).cast(ROUNDED_VOLUME).alias("volume_l"),
        round_ratio(F.col("volume") * F.lit(100), F.col("_total"), 3).alias("share"),
    )


def top_sellers_month(seller_rows: DataFrame, k: int = 10) -> DataFrame:
    """Top k companies per market and month by positive volume."""
    return top_companies(seller_rows, MARKET, k)


def top_sellers_year(seller_rows: DataFrame, k: int = 10) -> DataFrame:
    """Top k companies per (year, state, product) by their positive monthly balances."""
    return top_companies(seller_rows, ["year", "state", "product"], k)


def group_share(seller_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Annual volume and share of chosen company groups against all positive sellers.

    ``groups`` has the chosen values of ``company_group``.
    """
    annual = ["year", "state", "product"]
    volumes = _positive_company_volumes(seller_rows, annual)
    totals = volumes.withColumn("_total", F.sum("volume").over(Window.partitionBy(*annual)))
    return totals.join(groups, "company_group", "left_semi").select(
        *annual,
        "company",
        "company_group",
        F.round("volume", 0).cast(ROUNDED_VOLUME).alias("volume_l"),
        round_ratio(F.col("volume") * F.lit(100), F.col("_total"), 3).alias("share"),
    )


def concentration_year(
    seller_rows: DataFrame, moderate: int = 1500, high: int = 2500, top_n: int = 3
) -> DataFrame:
    """Annual concentration recomputed from annual company volumes, never averaged."""
    annual = ["year", "state", "product"]
    rows = seller_rows.where(F.col("volume_l") > 0).withColumn("year", F.year("month"))
    volumes = rows.groupBy(*annual, "company").agg(
        F.sum("volume_l").cast(VOLUME_SUM).alias("volume")
    )
    ranked = ranked_shares(volumes, annual, "company", "volume")
    c = concentration(ranked, annual, "company", "volume", moderate, high, top_n)
    return c.select(
        *annual,
        F.round("_total", 0).cast(ROUNDED_VOLUME).alias("volume_l"),
        F.col("entities").alias("companies"),
        round_ratio(F.col("_sum_sq") * F.lit(10000), F.col("_total") * F.col("_total"), 0).alias(
            "hhi"
        ),
        round_ratio(F.col("_top") * F.lit(100), F.col("_total"), 2).alias("top3_share"),
        F.col("leader").alias("leader_company"),
        round_ratio(F.col("_leader_v") * F.lit(100), F.col("_total"), 2).alias("leader_share"),
        "band",
    )


# Movements of a seller in its market over the observed months.
ENTRY = "ENTRADA"
EXIT = "SAIDA"
ENTRY_AND_EXIT = "ENTRADA_E_SAIDA"
SIDE = ["state", "product"]


def seller_entry_exit(seller_volume: DataFrame) -> DataFrame:
    """Sellers that entered or left a (state, product) market within the observed months.

    A seller enters when its first month with positive net volume comes after
    the first positive month of its market, and exits when its last one comes
    before the market's last positive month; sellers present from the first
    month to the last are left out. Both steps are partially aggregated
    ``groupBy``s (seller grain, then market grain), so a market holding most
    of the volume rows still splits across tasks before its one-row summary.
    """
    positive = seller_volume.where(F.col("volume_l") > 0)
    per_seller = positive.groupBy(*SIDE, "seller_key").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("months_active"),
        F.sum("volume_l").cast(VOLUME_SUM).alias("volume_l"),
        F.min("company").alias("company"),
        F.min("company_group").alias("company_group"),
    )
    bounds = positive.groupBy(*SIDE).agg(
        F.min("month").alias("market_first_month"),
        F.max("month").alias("market_last_month"),
    )
    entered = F.col("first_month") > F.col("market_first_month")
    exited = F.col("last_month") < F.col("market_last_month")
    movement = (
        F.when(entered & exited, F.lit(ENTRY_AND_EXIT))
        .when(entered, F.lit(ENTRY))
        .when(exited, F.lit(EXIT))
    )
    return (
        per_seller.join(bounds, SIDE)
        .select(
            *SIDE,
            "seller_key",
            "company",
            "company_group",
            "first_month",
            "last_month",
            "months_active",
            "volume_l",
            "market_first_month",
            "market_last_month",
            movement.alias("movement"),
        )
        .where(F.col("movement").isNotNull())
    )
