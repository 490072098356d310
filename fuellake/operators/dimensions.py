"""Conformed dimensions: calendar, state, locality, product, seller, outlet, brand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.functions import UNBRANDED_LABEL, clean_text, is_state_code
from fuellake.operators.conform import NOT_INFORMED
from fuellake.operators.keys import lookup_join
from fuellake.operators.references import UNCLASSIFIED


def dim_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every day of the inclusive year range with its calendar attributes.

    Days are generated from a range of day numbers, so the work is split
    across tasks rather than exploded from a single array.
    """
    if first_year > last_year:
        raise ValueError(f"first year {first_year} is after last year {last_year}")
    start = date(first_year, 1, 1)
    n_days = (date(last_year, 12, 31) - start).days
    days = spark.range(0, n_days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"),
        F.quarter("day").alias("quarter"),
        F.when(F.month("day") <= 6, F.lit(1)).otherwise(F.lit(2)).alias("half"),
        F.trunc("day", "month").alias("month_start"),
    )


def dim_locality(silver_sales: DataFrame) -> DataFrame:
    """One row per valid (7-digit code, state) with the least name and region."""
    grouped = (
        silver_sales.where(F.col("code_valid"))
        .groupBy("code", "state")
        .agg(F.min("municipio").alias("name"), F.min("grande_regiao").alias("region"))
    )
    return grouped.select(
        "code", "state", "name", clean_text("name").alias("name_clean"), "region"
    )


def locality_lookup(localities: DataFrame) -> DataFrame:
    """Per (cleaned name, state): the least code, and how many codes share the name."""
    return localities.groupBy("name_clean", "state").agg(
        F.min("code").alias("code"), F.count(F.lit(1)).alias("codes")
    )


def dim_state(localities: DataFrame, prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Two-letter states seen in localities, prices or seller volumes, with a known region."""
    seen = (
        localities.select("state")
        .unionByName(prices.select("state"))
        .unionByName(volumes.select("state"))
        .where(is_state_code("state"))
        .distinct()
    )
    regions = localities.groupBy("state").agg(F.min("region").alias("region"))
    return seen.join(regions, "state", "left").select("state", "region")


def dim_product(products: DataFrame) -> DataFrame:
    """One row per conformed product with its uses joined and whether any label is main."""
    return products.groupBy("product").agg(
        F.min("family").alias("family"),
        F.min("reconciliation_group").alias("reconciliation_group"),
        F.array_join(F.sort_array(F.collect_set("compatibility")), " | ").alias("compatibilities"),
        F.bool_or("is_main").alias("is_main"),
    )


def dim_seller(volumes: DataFrame, companies: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One row per seller match key with active months and its classification.

    Unclassified sellers are their own company, in the 'unclassified' group.
    """
    sellers = volumes.groupBy("seller_key").agg(
        F.min("vendedor").alias("seller_name"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    ref = companies.select(
        F.col("seller_key").alias("_c_key"),
        F.col("company").alias("_c_company"),
        F.col("company_group").alias("_c_group"),
        "classification_source",
        "valid_from",
        "valid_to",
    )
    joined = lookup_join(sellers, ref, sellers["seller_key"] == ref["_c_key"], "left", max_rows)
    return joined.select(
        "seller_key",
        "seller_name",
        "first_month",
        "last_month",
        F.coalesce("_c_company", "seller_name").alias("company"),
        F.coalesce("_c_group", F.lit(UNCLASSIFIED)).alias("company_group"),
        "classification_source",
        "valid_from",
        "valid_to",
        F.col("classification_source").isNotNull().alias("mapped"),
    )


def dim_outlet(outlets: DataFrame) -> DataFrame:
    """One row per valid 14-digit tax id; attributes are each the least non-null value."""
    return (
        outlets.where(F.col("tax_id_valid"))
        .groupBy("tax_id")
        .agg(
            F.min("razaosocial").alias("razaosocial"),
            F.min("state").alias("state"),
            F.min("municipio").alias("municipio"),
            F.min("brand").alias("brand"),
            F.max("snapshot_date").alias("snapshot_date"),
        )
    )


def dim_brand(outlets: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct brands of the registry and the price survey, case kept."""
    brands = (
        outlets.select(F.coalesce("brand", F.lit(NOT_INFORMED)).alias("brand"))
        .unionByName(prices.select(F.coalesce("bandeira", F.lit(NOT_INFORMED)).alias("brand")))
        .distinct()
    )
    return brands.select("brand", (clean_text("brand") == UNBRANDED_LABEL).alias("unbranded"))
