"""Deliveries of the raw tables: what changed between two of them, and whether each arrived in full."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_LOGGED = "NOT_LOGGED"
NO_ROWS = "NO_ROWS"
COMPLETE = "COMPLETE"
MISMATCH = "MISMATCH"


def last_two_batches(raw: DataFrame) -> list[str | None]:
    """Ids of the latest batch and the one before, by (load time, id); None where there is none."""
    loads = raw.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    found = [r["batch_id"] for r in loads.orderBy(F.desc("loaded_at"), F.desc("batch_id")).limit(2).collect()]
    return found + [None] * (2 - len(found))


def compared_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows of the last two deliveries with the number of times each holds them.

    Values are compared as text; the batch and its load time don't count. Adds
    ``latest_rows`` and ``previous_rows``.
    """
    latest, previous = last_two_batches(raw)
    values = [c for c in raw.columns if c not in ("batch_id", "loaded_at")]
    is_latest = F.col("batch_id") == F.lit(latest)
    return (
        raw.where(F.col("batch_id").isin([b for b in (latest, previous) if b is not None]))
        .groupBy(*[F.col(c).cast("string").alias(c) for c in values])
        .agg(F.count_if(is_latest).alias("latest_rows"), F.count_if(~is_latest).alias("previous_rows"))
    )


def changed_rows(compared: DataFrame) -> DataFrame:
    """Rows that the latest delivery holds more often (``added``) or less often (``removed``) than the one before."""
    more = F.col("latest_rows") - F.col("previous_rows")
    return (
        compared.where(more != 0)
        .withColumn("change", F.when(more > 0, "added").otherwise("removed"))
        .withColumn("times", F.abs(more))
        .drop("latest_rows", "previous_rows")
    )


def delivery_changes(compared: DataFrame, table_name: str) -> DataFrame:
    """Rows kept, added and removed per source file of one raw table."""
    kept = F.sum(F.least("latest_rows", "previous_rows"))
    counted = compared.groupBy("source_file").agg(
        F.sum("previous_rows").alias("previous_rows"), F.sum("latest_rows").alias("latest_rows"), kept.alias("kept")
    )
    return counted.select(
        F.lit(table_name).alias("table_name"),
        "source_file",
        "previous_rows",
        "latest_rows",
        "kept",
        (F.col("latest_rows") - F.col("kept")).alias("added"),
        (F.col("previous_rows") - F.col("kept")).alias("removed"),
    )


def logged_batch(ledger: DataFrame) -> str | None:
    """The batch of the ledger's latest load, ties by greater id; None for an empty ledger."""
    latest = ledger.agg(F.max(F.struct("loaded_at", "batch_id")).alias("b")).first()["b"]
    return latest and latest["batch_id"]


def load_audit(ledger: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Each batch and raw table: rows the load noted, rows present, and whether they agree.

    A ledger row that a re-run noted again counts once. ``chosen`` marks the batch
    to rebuild from, that of the latest load in the ledger.
    """
    present = reduce(
        DataFrame.unionByName,
        [df.groupBy("batch_id").agg(F.count("*").alias("present_rows")).withColumn("table_name", F.lit(n)) for n, df in raw.items()],
    )
    logged = ledger.select("batch_id", "table_name", "source_file", "row_count", "loaded_at").distinct()
    logged = logged.groupBy("batch_id", "table_name").agg(F.sum("row_count").alias("logged_rows"))
    pairs = (
        present.select("batch_id")
        .union(logged.select("batch_id"))
        .distinct()
        .select("batch_id", F.explode(F.array(*map(F.lit, raw))).alias("table_name"))
    )
    pair = ["batch_id", "table_name"]
    joined = pairs.join(logged, pair, "left").join(present, pair, "left").fillna(0, "present_rows")
    status = (
        F.when(F.col("logged_rows").isNull(), NOT_LOGGED)
        .when(F.col("present_rows") == 0, NO_ROWS)
        .when(F.col("logged_rows") == F.col("present_rows"), COMPLETE)
        .otherwise(MISMATCH)
    )
    return joined.select(
        *pair,
        "logged_rows",
        "present_rows",
        status.alias("status"),
        F.col("batch_id").eqNullSafe(F.lit(logged_batch(ledger))).alias("chosen"),
    )


def tables_without_rows(audit: DataFrame) -> list[str]:
    """Raw tables in which the chosen batch has no rows: a rebuild from it would be incomplete."""
    return sorted(r["table_name"] for r in audit.where("chosen AND present_rows = 0").collect())
