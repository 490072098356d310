"""Column profiles, most frequent values and the attribute catalog.

Every figure comes from one count per (table, column, value), computed from an
unpivoted view of the tables with map-side combining, and from the number of
rows of each table. So the values of a table are read once. The top values are picked in two
stages (per hash bucket of values, then per column) so that a column with
many distinct values is ranked by many tasks, not one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuellake.functions import round_ratio

TOP_BUCKETS = 64
ROW_HASH = "__row_hash"
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
UNORDERED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def _as_text(field: T.StructField, value: Column, time_zone: str) -> Column:
    dt = field.dataType
    if isinstance(dt, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(value, time_zone), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(value)
    return value.cast("string")


def _exact_text(field: T.StructField, value: Column, time_zone: str) -> Column:
    """Text that differs wherever the values do; timestamps count in microseconds."""
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(value).cast("string")
    return _as_text(field, value, time_zone)


def _from_exact_text(field: T.StructField, text: Column) -> Column:
    """The value that ``_exact_text`` has written."""
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(text.try_cast("bigint"))
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def least_hash_sample(df: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` rows of least hash, or the whole table if it has no more.

    The same rows come out however the table is split, since only their values
    count; of exact copies as many are taken as still fit. The limit is found 16 bits
    of the hash at a time: every pass sends one count per task and value of these
    bits, so no task sorts or holds the sample.
    """
    if rows < 1:
        raise ValueError("a sample needs at least one row")
    texts = [F.coalesce(F.to_json(F.struct(F.col(f"`{c}`").alias("v"))), F.lit("")) for c in df.columns]
    hashed = df.withColumn(ROW_HASH, F.xxhash64(*texts))
    within, wanted, prefix = hashed, rows, 0
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(F.col(ROW_HASH), shift)
        counts = sorted((r["d"], r["count"]) for r in within.groupBy(digit.alias("d")).count().collect())
        if sum(n for _, n in counts) <= wanted:
            # Only in the first pass: later ones look at more rows than are wanted.
            return df
        for prefix, n in counts:
            if n > wanted:
                break
            wanted -= n
        if not wanted:
            return hashed.where(digit < prefix).drop(ROW_HASH)
        within = within.where(digit == prefix)
    # What is left are copies of one row.
    below = hashed.where(F.col(ROW_HASH) < prefix)
    return below.unionByName(hashed.where(F.col(ROW_HASH) == prefix).limit(wanted)).drop(ROW_HASH)


def value_counts(tables: Mapping[str, DataFrame], time_zone: str) -> DataFrame:
    """Rows per (table, column, value) over non-missing values, values as text."""
    unpivoted, columns = None, []
    for name, df in tables.items():
        entries = []
        for f in df.schema.fields:
            # Rows are counted by a column's number, which is shorter than its names.
            value = F.when(~_missing(f), _exact_text(f, F.col(f"`{f.name}`"), time_zone))
            entries.append(F.struct(F.lit(len(columns)).alias("column"), value.alias("value")))
            categorical = isinstance(f.dataType, (T.StringType, T.BooleanType))
            columns.append(F.struct(F.lit(name).alias("t"), F.lit(f.name).alias("c"), F.lit(categorical).alias("k")))
        part = df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
        unpivoted = part if unpivoted is None else unpivoted.unionByName(part)
    named = F.array(*columns)[F.col("column")]
    return unpivoted.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).select(
        named["t"].alias("table_name"), named["c"].alias("column_name"), named["k"].alias("categorical"), "value", "n"
    )


def merged_counts(counts: DataFrame) -> DataFrame:
    """Counts of several slices of the same tables as one count per (table, column, value)."""
    return counts.groupBy("table_name", "column_name", "categorical", "value").agg(F.sum("n").alias("n"))


def column_profile(
    spark: SparkSession, tables: Mapping[str, DataFrame], counts: DataFrame | None = None
) -> DataFrame:
    """Per (table, column): type, rows, missing values and percent, distinct values, min and max.

    ``counts`` are the ``value_counts`` of the same tables, if they are at hand.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    counts = value_counts(tables, tz) if counts is None else counts
    column = ["table_name", "column_name"]
    fields = [(name, f) for name, df in tables.items() for f in df.schema.fields]
    listed = spark.createDataFrame(
        [(name, f.name, f.dataType.simpleString()) for name, f in fields],
        "table_name string, column_name string, data_type string",
    )
    sizes = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    # Least and greatest values are found in the column's own type, for each type apart.
    ordered = {f.dataType.simpleString(): f for _, f in fields if not isinstance(f.dataType, UNORDERED)}
    bounds, least, greatest = [], [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for i, (kind, f) in enumerate(ordered.items()):
        typed = F.when(F.col("data_type") == kind, _from_exact_text(f, F.col("value")))
        bounds += [F.min(typed).alias(f"lo{i}"), F.max(typed).alias(f"hi{i}")]
        least.append(_as_text(f, F.col(f"lo{i}"), tz))
        greatest.append(_as_text(f, F.col(f"hi{i}"), tz))
    present = (
        counts.join(F.broadcast(listed), column)
        .groupBy(*column)
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("present"), *bounds)
        .select(
            *column, "distinct_values", "present", F.coalesce(*least).alias("min_value"), F.coalesce(*greatest).alias("max_value")
        )
    )
    joined = listed.join(reduce(DataFrame.unionByName, sizes), "table_name").join(present, column, "left")
    nulls = F.col("rows") - F.coalesce("present", F.lit(0))
    return joined.select(
        *column,
        "data_type",
        F.col("rows").cast("bigint").alias("rows"),
        nulls.cast("bigint").alias("nulls"),
        F.coalesce(round_ratio(nulls * F.lit(100), F.col("rows"), 4), F.lit(0.0)).alias("null_pct"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def sampled_column_profile(spark: SparkSession, tables: Mapping[str, DataFrame], rows: int) -> DataFrame:
    """``column_profile`` from at most ``rows`` rows of each table (see ``least_hash_sample``).

    ``rows`` and all other figures are those of the sample. ``profile_mode`` is
    ``full`` where the sample is the whole table, else ``sample``.
    """
    samples = {name: least_hash_sample(df, rows) for name, df in tables.items()}
    whole = [name for name, df in tables.items() if samples[name] is df]
    mode = F.when(F.col("table_name").isin(whole), "full").otherwise("sample")
    return column_profile(spark, samples).withColumn("profile_mode", mode)


def top_categories(
    spark: SparkSession, tables: Mapping[str, DataFrame], k: int = 5, counts: DataFrame | None = None
) -> DataFrame:
    """The k most frequent values of each text or boolean column as 'value (count)' joined by ' | '.

    ``counts`` are the ``value_counts`` of the same tables, if they are at hand.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    counts = (value_counts(tables, tz) if counts is None else counts).where(F.col("categorical"))
    column = ["table_name", "column_name"]
    by_bucket = Window.partitionBy(*column, "_bucket").orderBy(F.col("n").desc(), F.col("value"))
    candidates = (
        counts.withColumn("_bucket", F.pmod(F.xxhash64("value"), F.lit(TOP_BUCKETS)))
        .withColumn("_r", F.row_number().over(by_bucket))
        .where(F.col("_r") <= k)
    )
    by_column = Window.partitionBy(*column).orderBy(F.col("n").desc(), F.col("value"))
    top = candidates.withColumn("_r", F.row_number().over(by_column)).where(F.col("_r") <= k)
    joined = top.groupBy(*column).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_r", "value", "n"))),
                lambda s: F.concat(s["value"], F.lit(" ("), s["n"].cast("string"), F.lit(")")),
            ),
            " | ",
        ).alias("top_values")
    )
    listed = spark.createDataFrame(
        [
            (name, f.name)
            for name, df in tables.items()
            for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.BooleanType))
        ],
        "table_name string, column_name string",
    )
    return listed.join(joined, column, "left").select(*column, "top_values")


def _default_description(data_type: Column, column_name: Column, table_name: Column) -> Column:
    return (
        F.when(data_type == "boolean", F.lit("Boolean indicator"))
        .when(column_name.endswith("_id"), F.lit("Technical identifier"))
        .when(column_name.endswith("_pct"), F.lit("Percentage"))
        .when(column_name.endswith("_litros") | column_name.endswith("_l"), F.lit("Volume in litres"))
        .otherwise(F.concat(F.lit("Field of "), table_name))
    )


def _default_domain(data_type: Column) -> Column:
    numeric = (
        data_type.isin("tinyint", "smallint", "int", "bigint", "float", "double")
        | data_type.startswith("decimal")
    )
    return (
        F.when(data_type == "boolean", F.lit("true or false"))
        .when(data_type == "date", F.lit("valid date"))
        .when(data_type.startswith("timestamp"), F.lit("valid timestamp"))
        .when(numeric, F.lit("numeric value"))
        .otherwise(F.lit("observed category"))
    )


def attribute_catalog(
    profile: DataFrame, categories: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Profiles joined to the data dictionary, with rule-based defaults for what it lacks.

    Dictionary entries naming no profiled column are dropped; repeated
    entries of one (table, column) are copies and count once.
    """
    entries = dictionary.groupBy(
        F.col("tabela").alias("table_name"), F.col("coluna").alias("column_name")
    ).agg(
        F.min("descricao").alias("_desc"),
        F.min("dominio_esperado").alias("_domain"),
        F.min("unidade").alias("_unit"),
        F.min("origem_linhagem").alias("_lineage"),
    )
    key = ["table_name", "column_name"]
    joined = profile.join(categories, key, "left").join(entries, key, "left")
    t, c, dt = F.col("table_name"), F.col("column_name"), F.col("data_type")
    return joined.select(
        *key,
        "data_type",
        "rows",
        "nulls",
        "null_pct",
        "distinct_values",
        "min_value",
        "max_value",
        "top_values",
        F.coalesce("_desc", _default_description(dt, c, t)).alias("description"),
        F.coalesce("_domain", _default_domain(dt)).alias("domain"),
        F.coalesce("_unit", F.lit("not applicable")).alias("unit"),
        F.coalesce("_lineage", F.concat(F.lit("produced by "), t)).alias("lineage"),
    )
