"""Loading landed files into raw ("Bronze") tables, and reporting the batch to rebuild from.

A load reads every chosen CSV file and archive member as text, names the
columns by the normalised header, stamps lineage (source file, source name,
batch id, load time) and appends to one raw table per source, partitioned by
batch id. Loading a batch again replaces only its own part, so a load that
stopped half way and is run again with the same batch id leaves exactly one
copy. The ledger is written last: a batch without ledger rows was never
completed, and ``loaded_tables`` doesn't show its rows.
"""

from __future__ import annotations

import csv
import io
import logging
import sys
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuellake.plans.store import TableStore
from fuellake.sources import headers, landing
from fuellake.sources.tables import Batch, batch_rows, choose_batch

# Raw table of each source, by the first word of the input name.
RAW_TABLE_OF_SOURCE = {
    "precos": "fuel_prices",
    "logistica": "seller_volumes",
    "vendas": "locality_sales",
    "cadastro": "outlet_registry",
}
LEDGER = "load_ledger"
LEDGER_SCHEMA = "table_name string, source string, rows long, batch_id string, loaded_at timestamp"

log = logging.getLogger(__name__)

# The CSV reader below runs on executors; ship this module with it by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
ROWS_PER_BATCH = 10_000

LINE_SCHEMA = T.StructType(
    [
        T.StructField("input_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)


def raw_table_name(input_name: Column) -> Column:
    """Raw table of an input: its source word mapped, or 'raw_' + that word."""
    word = F.split(input_name, "_").getItem(0)
    known = F.create_map(*[F.lit(x) for kv in RAW_TABLE_OF_SOURCE.items() for x in kv])
    return F.coalesce(known[word], F.concat(F.lit("raw_"), word))


def _rows_of(stream, encoding: str, delimiter: str, has_bom: bool) -> Iterator[list]:
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    if has_bom:
        text.read(1)
    csv.field_size_limit(1 << 31)
    reader = csv.reader(text, delimiter=delimiter, quotechar='"', doublequote=True)
    next(reader, None)
    for fields in reader:
        if len(fields) > 1 or "".join(fields).strip():  # only a blank line is no row
            yield [f if f != "" else None for f in fields]


def _read_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.member_path is None:
                stream = io.BytesIO(row.content)
            else:
                stream = zipfile.ZipFile(io.BytesIO(row.content)).open(row.member_path)
            out = []
            for fields in _rows_of(stream, row.encoding, row.delimiter, bool(row.has_bom)):
                out.append((row.input_name, row.path, row.member_path, fields))
                if len(out) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(out, columns=LINE_SCHEMA.fieldNames())
                    out = []
            if out:
                yield pd.DataFrame(out, columns=LINE_SCHEMA.fieldNames())


def file_headers(expected: DataFrame, files: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Shape of every readable file and member of the expected inputs, and one row per field of its header."""
    chosen = files.join(expected.select(F.col("relative_path").alias("path")), "path", "left_semi")
    profile = landing.raw_csv_profile(expected, chosen, max_rows).where(F.col("error").isNull())
    return profile, landing.header_normalize(profile)


def parsed_rows(expected: DataFrame, files: DataFrame, profile: DataFrame) -> DataFrame:
    """Data rows of the expected inputs as (input, file, member, fields); each file is parsed once."""
    inputs = expected.select("input_name", F.col("relative_path").alias("path"))
    sources = (
        profile.join(inputs, "path")
        .join(files.select("path", "content"), "path")
        .select("input_name", "path", "member_path", "encoding", "delimiter", "has_bom", "content")
    )
    return sources.mapInPandas(_read_lines, LINE_SCHEMA)


def _refuse_unverified(manifest: DataFrame, chosen: Sequence[str]) -> None:
    """Raise unless all chosen inputs are verified; note the inputs that are left out."""
    status = {r["input_name"]: r["status"] for r in manifest.select("input_name", "status").collect()}
    bad = [f"{name} ({status.get(name, 'unknown')})" for name in chosen if status.get(name) != landing.VERIFIED]
    if bad:
        raise ValueError(f"load refused, inputs not verified: {', '.join(sorted(bad))}")
    left_out = [f"{name} ({found})" for name, found in sorted(status.items()) if name not in set(chosen)]
    if left_out:
        log.warning("inputs left out of the load: %s", ", ".join(left_out))


def bronze_ingest(
    spark: SparkSession,
    expected: DataFrame,
    files: DataFrame,
    store: TableStore,
    batch_id: str,
    loaded_at: datetime,
    inputs: Sequence[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Load a batch of verified inputs into raw tables and return its ledger rows.

    Fails before writing anything when a chosen input is not verified or when a
    file supplies no state under any accepted name. Columns that a file names
    otherwise are stored under the raw table's name. Inputs that are left out and
    inputs that deliver no file are logged. A file with a header alone counts 0 rows.
    """
    chosen = list(inputs) if inputs is not None else [r["input_name"] for r in expected.select("input_name").collect()]
    _refuse_unverified(landing.landing_manifest(expected, files, max_rows), chosen)
    expected = expected.where(F.col("input_name").isin(chosen))
    profile, names = file_headers(expected, files, max_rows)
    refused = headers.refused_files(headers.column_aliases(names)).collect()
    if refused:
        listed = ", ".join(f"{r['member_path'] or r['path']} ({', '.join(r['missing'])})" for r in refused)
        raise ValueError(f"load refused, files lack required columns: {listed}")
    # One row per file or member, whatever its size.
    of_file = (
        names.groupBy("path", "member_path")
        .agg(F.sort_array(F.collect_list(F.struct("position", "name"))).alias("fields"))
        .join(expected.select("input_name", F.col("relative_path").alias("path")), "path")
        .select("input_name", "path", "member_path", "fields.name", raw_table_name(F.col("input_name")).alias("table_name"))
        .orderBy("table_name", "path", "member_path")
        .collect()
    )
    silent = sorted(set(chosen) - {r["input_name"] for r in of_file})
    if silent:
        log.warning("inputs that delivered no file: %s", ", ".join(silent))
    ledger = []
    for table in sorted({r["table_name"] for r in of_file}):
        own = [r for r in of_file if r["table_name"] == table]
        plan = [(r["path"], r["member_path"] or "", headers.table_columns(table, r["name"])) for r in own]
        columns = list(dict.fromkeys(name for _, _, found in plan for name in found))
        plans = spark.createDataFrame(plan, "path string, _member string, names array<string>")
        sources = sorted({r["input_name"] for r in own})
        rows = parsed_rows(expected.where(F.col("input_name").isin(sources)), files, profile)
        rows = rows.withColumn("_member", F.coalesce("member_path", F.lit(""))).join(F.broadcast(plans), ["path", "_member"])
        by_name = F.map_from_arrays(
            F.col("names"),
            F.transform(F.col("names"), lambda _n, i: F.try_element_at(F.col("fields"), i + 1)),
        )
        typed = rows.select(
            *[by_name[c].alias(c) for c in columns],
            F.concat_ws("/", "path", "member_path").alias("source_file"),
            F.col("input_name").alias("source_name"),
            F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        )
        count = store.publish_part(table, typed, "batch_id", batch_id).count()
        ledger.append((table, ",".join(sources), count, batch_id, loaded_at))
    noted = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    # Written last: from here on the batch counts as loaded. Loading it again replaces its rows.
    store.publish_part(LEDGER, noted, "batch_id", batch_id)
    return noted


def loaded_tables(store: TableStore, names: Sequence[str]) -> dict[str, DataFrame | None]:
    """Raw tables with the rows of completed loads alone; a table without any is None.

    A load that stopped before its ledger rows were written stays out of sight.
    """
    complete = store.parts(LEDGER)
    return {n: store.read(n, complete) if set(store.parts(n)) & set(complete) else None for n in names}


def batch_select(tables: dict[str, DataFrame], batch_id: str | None = None) -> DataFrame:
    """Per raw table: the batch to rebuild from (given or latest), its load time and row count."""
    parts = []
    for name, df in tables.items():
        batch: Batch = choose_batch(df, name, batch_id)
        parts.append(
            batch_rows(df, batch).agg(
                F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("loaded_at")
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(batch.batch_id).alias("batch_id"),
                "loaded_at",
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
