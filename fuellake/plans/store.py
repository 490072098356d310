"""Where published tables are written.

Tables are Parquet folders under a lake root. Writing a table and reading it
back also cuts the lineage, so later stages start from the written files and
a lost executor never recomputes the whole chain. The default root lies in
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def configured_shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is configured."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    folder = configured_shared_folder(spark)
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set: configure a shared folder or pass a lake root"
        )
    return folder


def default_lake_root(spark: SparkSession, source_folder: str) -> str:
    """A lake root in the shared folder, one per source folder."""
    source = source_folder if "://" in source_folder else os.path.abspath(source_folder)
    tag = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{shared_folder(spark).rstrip('/')}/fuellake/{tag}"


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any file system, or None if there is none."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(at) if files.exists(at) else None


@dataclass(frozen=True)
class Version:
    """One complete write of a table, or of one part of it."""

    folder: str
    schema: T.StructType
    column: str | None = None
    part: str | None = None


class TableStore:
    """Publishes DataFrames as versioned Parquet tables under one root.

    Every write goes to a folder of its own. A small record, put in place once
    Spark has written all files, makes it the table's current version and holds
    its schema. Results that read an earlier version stay readable, and a write
    that stopped half way changes nothing. Earlier versions stay until they are
    cleared away by the retention policy; ``superseded`` lists their folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table ``name`` (schema included) and return what was written."""
        version = Version(f"version={uuid.uuid4().hex}", df.schema)
        df.write.partitionBy(*partition_by or []).parquet(f"{self.path(name)}/{version.folder}")
        self._record(name, version)
        return self._scan(name, [version])

    def publish_part(self, name: str, df: DataFrame, column: str, part: str) -> DataFrame:
        """Replace the rows of ``name`` whose ``column`` is ``part``; other parts stay. Returns those rows.

        Later parts may have further columns. Readers that filter by ``column`` open only the parts they need.
        """
        escaped = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(part)
        schema = T.StructType([*df.drop(column).schema, T.StructField(column, T.StringType())])
        version = Version(f"{column}={escaped}/version={uuid.uuid4().hex}", schema, column, part)
        df.drop(column).write.parquet(f"{self.path(name)}/{version.folder}")
        self._record(name, version)
        return self._scan(name, [version])

    def publish_once(self, name: str, df: DataFrame) -> DataFrame:
        """The table ``name`` as some job has written it to its end, or else written now.

        Each writer has its own folder, complete once Spark's success marker is in
        it. Writers that run side by side or stop half way don't disturb each other.
        """
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/_SUCCESS")
        files = at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = sorted(str(s.getPath().getParent()) for s in files.globStatus(at) or [])
        if not done:
            done = [f"{self.path(name)}/{uuid.uuid4().hex}"]
            df.write.parquet(done[0])
        return self.spark.read.parquet(done[0])

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The current version of the table, or only the given parts of it; parts that don't exist have no rows."""
        current = self._current(name)
        if not current:
            raise ValueError(f"table {name!r} has not been published")
        return self._scan(name, current if parts is None else [v for v in current if v.part in set(parts)], current)

    def parts(self, name: str) -> list[str]:
        """The published parts of the table, in order."""
        return sorted(v.part for v in self._current(name) if v.part is not None)

    def exists(self, name: str) -> bool:
        return bool(self._current(name))

    def superseded(self, name: str) -> list[str]:
        """Folders of complete versions that newer ones have replaced."""
        kept = {v.folder for v in self._current(name)}
        return [f"{self.path(name)}/{v.folder}" for v in self._versions(name) if v.folder not in kept]

    def _scan(self, name: str, versions: list[Version], of: list[Version] | None = None) -> DataFrame:
        """Read versions with the schemas they were written with, so that empty ones are read as well."""
        fields = {f.name: f for v in of or versions for f in v.schema}
        schema = T.StructType([*fields.values()])
        if not versions:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if versions[0].part is not None:
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(*[f"{self.path(name)}/{v.folder}" for v in versions]).select(*fields)

    def _files(self, path: str):
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _record(self, name: str, version: Version) -> None:
        """Make a version current. The record appears under its final name only once it is whole."""
        number = len(self._records(name)) + 1
        written, files = self._files(f"{self.path(name)}/_versions/{number:09d}-{uuid.uuid4().hex}")
        text = json.dumps({**asdict(version), "schema": version.schema.jsonValue()})
        out = files.create(written)
        out.write(bytearray(text.encode()))
        out.close()
        if not files.rename(written, written.suffix(".json")):
            raise OSError(f"could not record a version of {name}")

    def _records(self, name: str) -> list:
        at, files = self._files(f"{self.path(name)}/_versions/*.json")
        return sorted((s.getPath() for s in files.globStatus(at) or []), key=lambda p: p.getName())

    def _versions(self, name: str) -> list[Version]:
        found = []
        for at in self._records(name):
            stream = at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(at)
            try:
                record = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            found.append(Version(**{**record, "schema": T.StructType.fromJson(record["schema"])}))
        return found

    def _current(self, name: str) -> list[Version]:
        """A whole table replaces everything before it, a part only the same part."""
        current: dict[str | None, Version] = {}
        for version in self._versions(name):
            if version.part is None:
                current.clear()
            else:
                current.pop(None, None)
            current[version.part] = version
        return [*current.values()]
