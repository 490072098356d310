"""Data-quality rules and their results.

Rules are data: an id, the judged table, a violation predicate and a
severity. All rules of one table are counted in a single aggregate (one scan
per table), then turned into one result row per rule. A null predicate is
not a violation. No status stops a run; results are published for review.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import parse_month, round_ratio
from fuellake.operators.marts import DIVERGENT, INCOMPLETE
from fuellake.operators.references import UNMAPPED

PASSED = "APROVADA"
WARNING = "ATENCAO"
INFO = "INFORMATIVA"

# Main seller-volume labels that must always be mapped to a product.
MAIN_SELLER_LABELS = ("GASOLINA C - COMUM", "ETANOL HIDRATADO - COMUM")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    description: str
    violation: Column
    severity: str


def rule_results(df: DataFrame, table_name: str, rules: Sequence[Rule], run_at: datetime) -> DataFrame:
    """One row per rule: rows judged, rows affected, percent and status, from one aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"_a{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.col(f"_a{i}").alias("affected"),
                F.lit(r.severity).alias("severity"),
            )
            for i, r in enumerate(rules)
        ]
    )
    long = counts.select("total", F.inline(entries))
    return _finish(long, table_name, run_at)


def _finish(long: DataFrame, table_name: str, run_at: datetime) -> DataFrame:
    return long.select(
        "rule_id",
        F.lit(table_name).alias("table_name"),
        F.col("total").cast("bigint").alias("total"),
        F.col("affected").cast("bigint").alias("affected"),
        F.coalesce(round_ratio(F.col("affected") * F.lit(100), F.col("total"), 4), F.lit(0.0)).alias(
            "affected_pct"
        ),
        F.when(F.col("affected") == 0, F.lit(PASSED)).otherwise(F.col("severity")).alias("status"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
    )


def price_rules(prices: DataFrame, outliers: DataFrame, run_at: datetime) -> DataFrame:
    """The six price rules: five over typed prices, one over the outlier flags."""
    typed = rule_results(
        prices,
        "silver_prices",
        [
            Rule("PRECO_001", "price null or not positive", F.col("price").isNull() | (F.col("price") <= 0), WARNING),
            Rule("PRECO_002", "tax id is not 14 digits", ~F.col("tax_id_valid"), WARNING),
            Rule("PRECO_003", "locality not matched", ~F.col("locality_matched"), WARNING),
            Rule("PRECO_004", "product not mapped", F.col("product") == UNMAPPED, WARNING),
            Rule("PRECO_005", "repeated observation key", F.col("is_duplicate"), INFO),
        ],
        run_at,
    )
    flagged = rule_results(
        outliers,
        "price_outliers",
        [Rule("PRECO_006", "price outside the interquartile fences", F.col("is_outlier"), INFO)],
        run_at,
    )
    return typed.unionByName(flagged)


def seller_volume_rules(raw_batch: DataFrame, volumes: DataFrame, run_at: datetime) -> DataFrame:
    """The seven seller-volume rules; the month rule judges the raw rows of the batch."""
    months = rule_results(
        raw_batch,
        "seller_volumes",
        [Rule("LOGISTICA_001", "month does not read as yyyy/MM", parse_month("periodo").isNull(), WARNING)],
        run_at,
    )
    typed = rule_results(
        volumes,
        "silver_seller_volumes",
        [
            Rule("LOGISTICA_002", "state is not two letters", ~F.col("state_valid"), INFO),
            Rule("LOGISTICA_003", "seller blank", F.col("seller_key") == "", WARNING),
            Rule("LOGISTICA_004", "volume missing", F.col("volume").isNull(), WARNING),
            Rule(
                "LOGISTICA_005",
                "main label not mapped",
                F.col("label").isin(*MAIN_SELLER_LABELS) & (F.col("product") == UNMAPPED),
                WARNING,
            ),
            Rule("LOGISTICA_006", "negative adjustment", F.col("negative"), INFO),
            Rule("LOGISTICA_007", "repeated key", F.col("is_duplicate"), WARNING),
        ],
        run_at,
    )
    return months.unionByName(typed)


def locality_sales_rules(sales: DataFrame, run_at: datetime) -> DataFrame:
    """The four locality-sales rules."""
    return rule_results(
        sales,
        "silver_locality_sales",
        [
            Rule(
                "VENDA_MUNICIPIO_001",
                "volume null or negative",
                F.col("volume").isNull() | (F.col("volume") < 0),
                WARNING,
            ),
            Rule(
                "VENDA_MUNICIPIO_002",
                "code is not 7 digits",
                F.col("code").isNotNull() & ~F.col("code").rlike(r"^[0-9]{7}$"),
                WARNING,
            ),
            Rule("VENDA_MUNICIPIO_003", "product not mapped", F.col("product") == UNMAPPED, WARNING),
            Rule("VENDA_MUNICIPIO_004", "repeated key", F.col("is_duplicate"), WARNING),
        ],
        run_at,
    )


def share_sum_rule(
    shares: DataFrame, run_at: datetime, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Markets whose shares do not sum to 100 within the tolerance; the total is markets."""
    sums = shares.groupBy("month", "state", "product").agg(F.sum("share").alias("s"))
    off = F.abs(F.col("s") - F.lit(100.0)) > F.lit(float(tolerance))
    counts = sums.agg(F.count(F.lit(1)).alias("total"), F.count_if(off).alias("affected"))
    long = counts.select(
        F.lit("PARTICIPACAO_003").alias("rule_id"),
        "total",
        "affected",
        F.lit(WARNING).alias("severity"),
    )
    return _finish(long, "market_share", run_at)


def market_rules(
    shares: DataFrame,
    locality_mart: DataFrame,
    reconciliation: DataFrame,
    run_at: datetime,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Share, locality-mart and reconciliation rules."""
    market_total = F.sum("volume_l").over(Window.partitionBy("month", "state", "product"))
    with_total = shares.withColumn("_positive_total", market_total)
    share = rule_results(
        with_total,
        "market_share",
        [
            Rule("PARTICIPACAO_001", "share outside 0-100", (F.col("share") < 0) | (F.col("share") > 100), WARNING),
            Rule(
                "PARTICIPACAO_002",
                "positive total null or not positive",
                F.col("_positive_total").isNull() | (F.col("_positive_total") <= 0),
                WARNING,
            ),
        ],
        run_at,
    )
    sums = share_sum_rule(shares, run_at, tolerance)
    mart = rule_results(
        locality_mart,
        "mart_locality_year",
        [
            Rule("MERCADO_MUNICIPIO_001", "sales without price", F.col("has_sales") & ~F.col("has_price"), INFO),
            Rule("MERCADO_MUNICIPIO_002", "price without sales", F.col("has_price") & ~F.col("has_sales"), WARNING),
            Rule(
                "MERCADO_MUNICIPIO_003",
                "price with insufficient coverage",
                F.col("has_price") & ~F.col("sufficient"),
                INFO,
            ),
        ],
        run_at,
    )
    recon = rule_results(
        reconciliation,
        "volume_reconciliation",
        [
            Rule("RECONCILIACAO_001", "incomplete period", F.col("status") == INCOMPLETE, INFO),
            Rule("RECONCILIACAO_002", "divergent volumes", F.col("status") == DIVERGENT, INFO),
        ],
        run_at,
    )
    return share.unionByName(sums).unionByName(mart).unionByName(recon)


def orphan_locality_rule(prices: DataFrame, localities: DataFrame, run_at: datetime) -> DataFrame:
    """Price rows whose locality code is absent from the locality dimension."""
    codes = (
        localities.select(F.col("code").alias("locality_code"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    marked = prices.select("locality_code").join(codes, "locality_code", "left")
    orphan = F.col("locality_code").isNotNull() & F.col("_known").isNull()
    counts = marked.agg(F.count(F.lit(1)).alias("total"), F.count_if(orphan).alias("affected"))
    long = counts.select(
        F.lit("INTEGRIDADE_001").alias("rule_id"),
        "total",
        "affected",
        F.lit(WARNING).alias("severity"),
    )
    return _finish(long, "silver_prices", run_at)


def quality_summary(results: DataFrame) -> DataFrame:
    """Per status: number of rules, affected rows and latest run time."""
    return results.groupBy("status").agg(
        F.count(F.lit(1)).alias("rules"),
        F.sum("affected").alias("affected"),
        F.max("run_at").alias("run_at"),
    )
