"""What the hand-kept maps and the sources leave unmatched, listed for the people who mend it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import clean_text
from fuellake.operators.conform import NOT_INFORMED
from fuellake.operators.references import LOCALITY_SALES_SOURCE, PRICE_SOURCE, SELLER_VOLUME_SOURCE, UNMAPPED


def _affected(typed: DataFrame, kind: str, source: str, value: str, missing: Column, volume: str | None) -> DataFrame:
    """Rows, their percent of the table and their volume for each ``value`` that is ``missing``."""
    litres = F.sum(volume) if volume else F.lit(None)
    grouped = typed.groupBy(F.col(value).alias("value"), missing.alias("missing")).agg(
        F.count("*").alias("rows"), litres.cast("decimal(30,3)").alias("volume_l")
    )
    total = grouped.agg(F.sum("rows").alias("total"))  # a single row
    return grouped.where("missing").crossJoin(F.broadcast(total)).select(
        F.lit(kind).alias("kind"),
        F.lit(source).alias("source"),
        "value",
        "rows",
        (F.lit(100.0) * F.col("rows") / F.col("total")).alias("rows_pct"),
        "volume_l",
    )


def mapping_gaps(prices: DataFrame, sales: DataFrame, volumes: DataFrame, companies: DataFrame) -> DataFrame:
    """Product labels and sellers that the hand-kept maps don't cover, with what each affects."""
    unmapped = F.col("product") == UNMAPPED
    known = companies.select("seller_key", F.lit(True).alias("known"))
    sellers = volumes.groupBy("seller_key", "seller_present").agg(F.count("*").alias("n"), F.sum("volume").alias("volume"))
    total = sellers.agg(F.sum("n").alias("total"))  # a single row
    unclassified = (
        sellers.where("seller_present")
        .join(known, "seller_key", "left_anti")
        .crossJoin(F.broadcast(total))
        .select(
            F.lit("SELLER").alias("kind"),
            F.lit(SELLER_VOLUME_SOURCE).alias("source"),
            F.col("seller_key").alias("value"),
            F.col("n").alias("rows"),
            (F.lit(100.0) * F.col("n") / F.col("total")).alias("rows_pct"),
            F.col("volume").cast("decimal(30,3)").alias("volume_l"),
        )
    )
    return (
        _affected(prices, "PRODUCT", PRICE_SOURCE, "label", unmapped, None)
        .unionByName(_affected(sales, "PRODUCT", LOCALITY_SALES_SOURCE, "label", unmapped, "volume"))
        .unionByName(_affected(volumes, "PRODUCT", SELLER_VOLUME_SOURCE, "label", unmapped, "volume"))
        .unionByName(unclassified)
    )


def locality_match_candidates(audit: DataFrame, localities: DataFrame) -> DataFrame:
    """The locality of the same state whose name is nearest to each surveyed name without a match.

    Nearest is by edit distance, ties by lower code. Only distinct names meet the
    localities of their state, so the join grows with the map, not with the survey.
    Distance and place are compared as one number, so that the pairs of names are
    judged as they come and never sorted or held.
    """
    names = (
        audit.where("NOT matched AND clean_name <> ''")
        .groupBy("state", "clean_name")
        .agg(F.sum("observations").alias("observations"))
    )
    in_order = Window.partitionBy("state").orderBy("code", "name_clean")
    places = localities.where("code IS NOT NULL").select(
        "state", "code", "name_clean", F.row_number().over(in_order).cast("long").alias("place")
    )
    distance = F.levenshtein("clean_name", "name_clean").cast("long")
    nearest = (
        names.join(places, "state", "left")
        .groupBy("state", "clean_name", "observations")
        .agg(F.min(F.shiftleft(distance, 32) + F.col("place")).alias("best"))
        .withColumn("place", F.col("best").bitwiseAND(2**32 - 1))
    )
    return nearest.join(places, ["state", "place"], "left").select(
        "state",
        "clean_name",
        "observations",
        F.col("code").alias("candidate_code"),
        F.col("name_clean").alias("candidate_name"),
        F.shiftright("best", 32).cast("int").alias("distance"),
    )


def _known_brand(brand: str) -> Column:
    cleaned = clean_text(brand)
    return F.when(~cleaned.isin("", NOT_INFORMED), cleaned)


def survey_registry_check(prices: DataFrame, outlets: DataFrame) -> DataFrame:
    """Stations of the price survey and of the registry side by side, and whether their brands agree.

    The survey's brand is the one on the latest day that has any, the least if
    that day has several.
    """
    brand = _known_brand("bandeira")
    by_day = F.struct(F.datediff(F.lit("1970-01-01"), "observed_on").alias("days_back"), brand.alias("brand"))
    surveyed = prices.where("tax_id_valid").groupBy("tax_id").agg(
        F.count("*").alias("observations"),
        F.max("observed_on").alias("last_observed"),
        F.min(F.when(brand.isNotNull(), by_day))["brand"].alias("survey_brand"),
    )
    registered = outlets.where("tax_id_valid").groupBy("tax_id").agg(F.collect_set(_known_brand("brand")).alias("brands"))
    status = (
        F.when(F.col("brands").isNull(), "SURVEY_ONLY")
        .when(F.col("observations").isNull(), "REGISTRY_ONLY")
        .when(F.col("survey_brand").isNull() | (F.size("brands") == 0), "BRAND_UNKNOWN")
        .when(F.array_contains("brands", F.col("survey_brand")), "SAME_BRAND")
        .otherwise("OTHER_BRAND")
    )
    return surveyed.join(registered, "tax_id", "full").select(
        "tax_id",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "last_observed",
        "survey_brand",
        F.coalesce(F.size("brands"), F.lit(0)).cast("long").alias("registry_brands"),
        status.alias("status"),
    )
