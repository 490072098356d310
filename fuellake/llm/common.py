"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.plans.store import configured_shared_folder

# Row key added to documents; the double underscore keeps it clear of input columns.
ROW = "__row"
# Bits of the row key for the place in a file; the file's number stands above them.
FILE_ROW_BITS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables, in the folder that all executors share.

    That folder is ``spark.checkpoint.dir``; only a session without one (a local
    run) gets a temporary folder, which is then set for the session.
    """
    shared = configured_shared_folder(spark)
    if not shared:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fuellake-"))
        shared = spark.sparkContext.getCheckpointDir()
    return f"{shared.rstrip('/')}/fuellake-llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Later steps then start from files, so a lost executor costs only the tasks
    it ran. The files stay, because the returned DataFrame reads them.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_stored(df: DataFrame) -> bool:
    """Whether each row is one row of a Parquet file, with columns or rows left out at most."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return False
    return True


def with_row(docs: DataFrame) -> DataFrame:
    """Documents with a row key, so that repeated ids stay separate rows.

    The key is the file's number, by path, and the row's place in the file. It is
    the same in every scan, however the files are split among tasks. Rows that
    don't come straight from Parquet files are written first.
    """
    if not is_stored(docs):
        docs = written(docs, "documents")
    path = F.col("_metadata.file_path")
    paths = docs.select(path.alias("path")).agg(F.array_sort(F.collect_set("path"))).first()[0]
    # One short row per file.
    files = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit("\0".join(paths)), "\0")).alias("__file", "__path"))
    keyed = docs.select("*", path.alias("__path"), F.col("_metadata.row_index").alias(ROW))
    key = F.shiftleft(F.col("__file").cast("long"), FILE_ROW_BITS) + F.col(ROW)
    return keyed.join(F.broadcast(files), "__path").withColumn(ROW, key).select(*docs.columns, ROW)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_fold(doc_id: str | Column, fold: int, folds: int = 5) -> Column:
    """True where the CRC-32 of the id's text leaves ``fold`` modulo ``folds``; a null id counts as ''."""
    text = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(None)).cast("string")
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary")) % folds == fold
