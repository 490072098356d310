"""Raw tables of the lake and the choice of the batch to rebuild from.

The four source tables hold every delivered text value plus the load lineage
(``source_file``, ``batch_id``, ``loaded_at``). Each raw row also carries a
stable identity (file path and row position from the Parquet scan), used to
break exact ties when one row must be picked among repeats; it survives task
retries because it comes from the file, not from execution order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.plans.store import file_status

SOURCE_TABLES = ("fuel_prices", "seller_volumes", "locality_sales", "outlet_registry")
CONFIG_TABLES = ("product_map", "company_groups", "attribute_dictionary")
FILE_TABLES = ("landing_files", "expected_inputs", "load_ledger")
ALL_TABLES = SOURCE_TABLES + CONFIG_TABLES + FILE_TABLES

# Columns each raw source must deliver, and columns it may lack (read as null).
LINEAGE = ("source_file", "batch_id", "loaded_at")
SOURCE_COLUMNS = {
    "fuel_prices": (
        ("estado_sigla", "municipio", "revenda", "cnpj_da_revenda", "produto",
         "data_da_coleta", "valor_de_venda", "unidade_de_medida"),
        ("bandeira", "nome_da_rua", "numero_rua", "complemento", "bairro", "cep",
         "valor_de_compra"),
    ),
    "seller_volumes": (
        ("periodo", "uf_destino", "produto", "vendedor", "qtd_produto_liquido"),
        (),
    ),
    "locality_sales": (
        ("ano", "uf", "codigo_ibge", "municipio", "vendas"),
        ("grande_regiao", "produto"),
    ),
    "outlet_registry": (
        (),
        ("codigoisimp", "autorizacao", "razaosocial", "cnpj", "endereco", "bairro", "cep",
         "uf", "municipio", "bandeira", "datapublicacao", "datavinculacao"),
    ),
}

ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def resolve_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Check a raw source's columns: a missing required one raises, a missing optional one is null text."""
    required, optional = SOURCE_COLUMNS[table_name]
    present = set(df.columns)
    lacking = [c for c in (*required, *LINEAGE) if c not in present]
    if lacking:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(lacking)}")
    missing = [c for c in optional if c not in present]
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]) if missing else df


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add the scan's file path and row index as a stable row identity.

    DataFrames that do not come from a file scan get a partition-based id,
    which is stable as long as their input partitioning is.
    """
    try:
        return df.select(
            "*",
            F.col("_metadata.file_path").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    except AnalysisException:
        return df.select(
            "*",
            F.lit("").alias(ROW_FILE),
            F.monotonically_increasing_id().alias(ROW_INDEX),
        )


class RawTables:
    """DataFrames of the raw lake tables, read from a folder on first use.

    Tables can also be given directly as keyword arguments; a table that is
    neither given nor present in the folder is None.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame | None):
        unknown = set(frames) - set(ALL_TABLES)
        if unknown:
            raise ValueError(f"unknown raw tables: {sorted(unknown)}")
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(spark, folder)

    def __getattr__(self, name: str) -> DataFrame | None:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            path = f"{(self._folder or '').rstrip('/')}/{name}.parquet"
            present = self._folder is not None and file_status(self._spark, path) is not None
            self._frames[name] = read_table(self._spark, self._folder, name) if present else None
        return self._frames[name]

    def identity(self, names: Sequence[str]) -> str:
        """A hash of the files behind the named tables; it changes when a file is added or replaced."""
        found = hashlib.sha256()
        for name in names:
            for file in sorted(self.table(name).inputFiles()):
                found.update(f"{name} {file}\n".encode())
            # Part files have fresh names; a table in a single file is replaced under its old name.
            status = self._folder and file_status(self._spark, f"{self._folder.rstrip('/')}/{name}.parquet")
            if status:
                found.update(f"{status.getLen()} {status.getModificationTime()}\n".encode())
        return found.hexdigest()

    def table(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"raw table {name!r} is not available")
        return df


@dataclass(frozen=True)
class Batch:
    table_name: str
    batch_id: str
    loaded_at: datetime | None


def choose_batch(df: DataFrame, table_name: str, batch_id: str | None = None) -> Batch:
    """The given batch, or the latest by (loaded_at, batch_id) descending.

    One partially aggregated row per task reaches the driver, whatever the
    table size. A given batch absent from the table, or an empty table,
    raises.
    """
    if batch_id is None:
        row = df.agg(F.max(F.struct("loaded_at", "batch_id")).alias("b")).first()
        if row is None or row["b"] is None:
            raise ValueError(f"{table_name} has no loaded batch")
        return Batch(table_name, row["b"]["batch_id"], row["b"]["loaded_at"])
    row = (
        df.where(F.col("batch_id") == batch_id)
        .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("t"))
        .first()
    )
    if row is None or row["n"] == 0:
        raise ValueError(f"{table_name} has no rows of batch {batch_id!r}")
    return Batch(table_name, batch_id, row["t"])


def batch_rows(df: DataFrame, batch: Batch) -> DataFrame:
    """Rows of one batch; the equality filter reaches the Parquet scan."""
    return df.where(F.col("batch_id") == F.lit(batch.batch_id))
