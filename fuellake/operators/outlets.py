"""Stations of the registry followed through all its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions import clean_text, digits_only, utc_date
from fuellake.operators.conform import NOT_INFORMED


def outlet_history(registry: DataFrame) -> DataFrame:
    """Periods in which a station kept its brands, over the raw registry rows of all batches.

    A period is a longest run of consecutive deliveries that hold the station under
    the same brands. ``start`` tells how it began: ``INITIAL`` in the first delivery,
    ``APPEARED`` if the delivery before lacks the station, else ``REBRANDED``. Only
    14-digit tax ids count. Unknown brands are left out, and case and accents of
    brands don't matter.
    """
    loads = registry.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    # One row per delivery.
    in_order = Window.partitionBy(F.lit(0)).orderBy("loaded_at", "batch_id")
    loads = loads.select(
        "batch_id",
        utc_date("loaded_at").alias("day"),
        F.row_number().over(in_order).alias("place"),
        F.count("*").over(Window.partitionBy(F.lit(0))).alias("deliveries"),
    )
    brand = clean_text("bandeira")
    held = (
        registry.select("batch_id", digits_only("cnpj").alias("tax_id"), brand.alias("brand"))
        .where(F.length("tax_id") == 14)
        .groupBy("tax_id", "batch_id")
        .agg(F.collect_set(F.when(~F.col("brand").isin("", NOT_INFORMED), F.col("brand"))).alias("brands"))
        .select("tax_id", "batch_id", F.array_join(F.array_sort("brands"), " | ").alias("brands"))
        .join(loads, "batch_id")
    )
    by_station = Window.partitionBy("tax_id").orderBy("place")
    follows = F.lag("place").over(by_station) == F.col("place") - 1
    same = F.lag("brands").over(by_station) == F.col("brands")
    start = (
        F.when(F.col("place") == 1, "INITIAL")
        .when(~F.coalesce(follows, F.lit(False)), "APPEARED")
        .when(~same, "REBRANDED")
    )
    periods = held.withColumn("start", start).withColumn("period", F.count("start").over(by_station))
    return periods.groupBy("tax_id", "period").agg(
        F.min_by("batch_id", "place").alias("from_batch"),
        F.max_by("batch_id", "place").alias("to_batch"),
        F.min_by("day", "place").alias("from_date"),
        F.first("brands").alias("brands"),
        F.max("start").alias("start"),
        (F.max("place") == F.max("deliveries")).alias("is_current"),
    ).drop("period")
