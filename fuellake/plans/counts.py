"""Value counts of raw tables, kept per delivery so that a new one doesn't recount the old ones."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.operators.profile import merged_counts, value_counts
from fuellake.plans.store import TableStore

COUNTS = "value_counts"


def _deliveries(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Slices of a table that are counted once each, by a name that changes with the slice.

    A raw table is counted by batch. A batch is known by its id, load time and
    number of rows. A table without batches, such as a mapping, is small and is known
    by the hashes of its rows.
    """
    if not {"batch_id", "loaded_at"} <= set(df.columns):
        texts = F.to_json(F.struct(*df.columns))
        found = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(texts).cast("decimal(38,0)")).alias("h")).first()
        slices = [((found["n"], found["h"], df.schema.simpleString()), df)]
    else:
        batches = df.groupBy("batch_id").agg(F.max("loaded_at").alias("t"), F.count(F.lit(1)).alias("n")).collect()
        slices = [((r["batch_id"], r["t"], r["n"], df.schema.simpleString()), df.where(F.col("batch_id").eqNullSafe(r["batch_id"]))) for r in batches]
    return {hashlib.sha256(repr((name, *known)).encode()).hexdigest()[:24]: rows for known, rows in slices}


def stored_value_counts(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``value_counts`` of the tables, of which only deliveries not counted before are read."""
    time_zone = store.spark.conf.get("spark.sql.session.timeZone")
    counted, wanted = set(store.parts(COUNTS)), []
    for name, df in tables.items():
        for part, rows in _deliveries(name, df).items():
            if part not in counted:
                store.publish_part(COUNTS, value_counts({name: rows}, time_zone), "slice", part)
            wanted.append(part)
    if not wanted:
        return value_counts(tables, time_zone)
    return merged_counts(store.read(COUNTS, wanted).drop("slice"))
