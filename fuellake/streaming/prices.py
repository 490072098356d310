"""Structured Streaming jobs over price observation files.

``price_file_stream`` appends each arriving row once, under the id of its
micro-batch, to a Parquet table. The query checkpoint records which files
each micro-batch read, and each micro-batch overwrites only its own folder,
so after a stop a restart with the same checkpoint neither loses nor
repeats rows.

``state_price_stream`` keeps running counts and price statistics per
(state, month, product label) in checkpointed state. Late rows still update
their month: there is no watermark, because a survey row may be re-filed
long after its month, and the state stays small (one row per state, month
and label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fuellake.functions import DECIMAL_TYPE


def read_price_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of price rows from the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        # A single file is watched through a glob that matches only its name,
        # since the file source lists folders or glob patterns.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_price_file_stream(
    rows: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every row under the id of the micro-batch that wrote it.

    Each micro-batch overwrites its own folder, so a micro-batch replayed
    after a restart replaces its earlier, possibly partial, output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/ingest_batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The appended rows with their micro-batch id."""
    rows = spark.read.parquet(output_path)
    return rows.withColumn("ingest_batch", F.col("ingest_batch").cast("bigint"))


def _price_text(c: F.Column) -> F.Column:
    """Price read with ',' as decimal point and '.' as grouping; unreadable is null."""
    t = F.replace(F.replace(F.trim(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return t.try_cast(DECIMAL_TYPE)


def state_month_aggregate(rows: DataFrame) -> DataFrame:
    """Running counts and price statistics per (state, month, label) of a price stream."""
    observed = F.try_to_date(F.col("data_da_coleta"), "dd/MM/yyyy")
    shaped = rows.select(
        F.upper(F.trim(F.col("estado_sigla"))).alias("state"),
        F.trunc(observed, "month").alias("month_start"),
        F.coalesce(F.upper(F.trim(F.col("produto"))), F.lit("")).alias("label"),
        _price_text(F.col("valor_de_venda")).alias("price"),
    ).where(F.col("month_start").isNotNull())
    priced = F.when(F.col("price") > 0, F.col("price"))
    return shaped.groupBy("state", "month_start", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(priced).alias("priced"),
        F.min(priced).alias("min_price"),
        F.max(priced).alias("max_price"),
        F.sum(priced).alias("_sum"),
    )


def finish_state_month(agg: DataFrame) -> DataFrame:
    return agg.select(
        "state",
        "month_start",
        "label",
        "rows",
        "priced",
        "min_price",
        "max_price",
        F.when(F.col("priced") > 0, F.col("_sum").cast("double") / F.col("priced")).alias("mean_price"),
    )


def start_state_price_stream(
    rows: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the running aggregate in checkpointed state; each micro-batch rewrites the result table.

    The complete result is small (one row per state, month and label), so
    every micro-batch replaces the table with the current state.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        finish_state_month(batch).write.mode("overwrite").parquet(output_path)

    writer = (
        state_month_aggregate(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
