"""Audit of how raw locality names in the price survey matched the locality dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.functions import clean_text


def locality_match_audit(prices: DataFrame, name_codes: DataFrame) -> DataFrame:
    """Per raw (locality name, state): the code found, observations and first and last day.

    ``name_codes`` holds (clean_name, state, ambiguous), ambiguous being true
    when two or more locality codes share that cleaned name in the state.
    """
    grouped = prices.groupBy("municipio", "state").agg(
        F.min("locality_code").alias("locality_code"),
        F.bool_or("locality_matched").alias("matched"),
        F.count(F.lit(1)).alias("observations"),
        F.min("observed_on").alias("first_day"),
        F.max("observed_on").alias("last_day"),
    )
    named = grouped.withColumn("clean_name", clean_text("municipio"))
    joined = named.join(name_codes, ["clean_name", "state"], "left")
    return joined.select(
        "municipio",
        "state",
        "clean_name",
        "locality_code",
        "matched",
        "observations",
        "first_day",
        "last_day",
        F.coalesce("ambiguous", F.lit(False)).alias("ambiguous"),
    )
