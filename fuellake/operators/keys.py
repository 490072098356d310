"""Key-level helpers: key hashes, duplicate flags, one survivor per key, checked lookups.

Duplicate flags and survivors are found by a window over the key, for which the
rows are shuffled and sorted once. Keys with very many rows would end in one task
each; they are aggregated apart, with map-side combining, and their facts reach
their rows by broadcast, so that these rows stay spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuellake.sources.tables import ROW_FILE, ROW_INDEX

# Keys that reach their rows by broadcast: at most so many, each with at least so many rows.
HOT_KEYS = 10_000
HOT_ROWS = 100_000
# One row in so many is looked at to find those keys. That decides where rows go, never what their flags are.
HOT_SEARCH = 64
# Rows that one task sorts, so that they fit into its memory.
ROWS_PER_TASK = 500_000


def key_hash(*parts: str | Column) -> Column:
    """Lower-case hex SHA-256 of a row key, the same for equal keys of any table.

    Each part is written as its length in bytes, a colon and its text, a null
    part as ``-``, so that no two keys are written alike: ``('a', None, 'b')`` gives
    the hash of ``1:a-1:b``.
    """
    texts = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _at_keys(df: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join a small table with the keys as ``_h0``, ``_h1``, ... to the rows by broadcast; null matches null."""
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)])
    return df.join(F.broadcast(per_key), same, how)


def spread_by_key(df: DataFrame, keys: Sequence[str], rows: int | None) -> DataFrame:
    """Deal rows that are to be sorted or grouped by ``keys`` to enough tasks.

    The session's number of shuffle partitions holds for tables of any size, so what
    one task sorts would grow with the table and spill. ``rows`` is about how many
    there are; without it, or when the usual number of tasks will do, nothing changes.
    """
    tasks = -(-(rows or 0) // ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def _dealt(df: DataFrame) -> Column:
    """A number for each row by where it stands in the input."""
    return F.xxhash64(*([c for c in (ROW_FILE, ROW_INDEX) if c in df.columns] or df.columns))


def hot_search_rows(df: DataFrame) -> DataFrame:
    """The rows that are looked at to find keys with very many rows."""
    return df.where(F.pmod(_dealt(df), F.lit(HOT_SEARCH)) == 0)


def _with_hot_facts(df: DataFrame, keys: Sequence[str], rank: Column, searched: DataFrame | None = None) -> DataFrame:
    """Add ``_place``, ``_hot_repeated`` and ``_hot_first`` to every row.

    Rows of a hot key are dealt to many places by where they stand in the input and
    know whether their key is repeated and whether they have its least ``rank``.
    All other rows have place 0 and null in both.
    """
    dealt = _dealt(df)
    names = [f"_h{i}" for i in range(len(keys))]
    hot = (
        (hot_search_rows(df) if searched is None else searched)
        .groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)])
        .agg(F.count(F.lit(1)).alias("_seen"))
        .where(F.col("_seen") * HOT_SEARCH >= HOT_ROWS)
        .orderBy(F.desc("_seen"), *names)
        .limit(HOT_KEYS)
        .select(*names)
    )
    facts = _at_keys(df, hot, keys, "inner").groupBy(*names).agg(
        F.count(F.lit(1)).alias("_key_rows"), F.min(rank).alias("_best")
    )
    place = F.when(F.col("_key_rows").isNull(), 0).otherwise(F.pmod(dealt, F.lit(HOT_KEYS)) + 1)
    return _at_keys(df, facts, keys, "left").select(
        *df.columns,
        place.alias("_place"),
        (F.col("_key_rows") > 1).alias("_hot_repeated"),
        F.when(F.col("_key_rows").isNotNull(), rank == F.col("_best")).alias("_hot_first"),
    )


def flag_repeated(df: DataFrame, keys: Sequence[str], flag: str = "is_duplicate") -> DataFrame:
    """Flag every row whose key occurs more than once, the first included; drop nothing."""
    rows = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_place"))
    return _with_hot_facts(df, keys, F.lit(0)).select(
        *df.columns, F.coalesce("_hot_repeated", rows > 1).alias(flag)
    )


def nulls_last(c: Column) -> list[Column]:
    """Sort fields that put nulls after every value in an ascending struct order."""
    return [c.isNull(), c]


def flag_repeated_and_survivor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    duplicate_flag: str = "is_duplicate",
    survivor_flag: str = "is_survivor",
    ties_are_copies: bool = False,
    searched: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Flag repeated keys and mark exactly one survivor per key.

    The survivor is the row with the least ``order`` values, compared in
    turn; exact ties fall to the stable row identity, so repeated identical
    rows still give a single survivor. With ``ties_are_copies``, rows that tie are
    equal in all that the caller keeps: any of them may survive, and the identity
    is left out of the result and of the shuffle. ``searched`` are the
    ``hot_search_rows`` of ``df``, if the caller can get them without typing all rows.
    ``n_rows``, about the number of rows, decides how many tasks sort them.
    """
    identity = [F.col(ROW_FILE), F.col(ROW_INDEX)]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate([*order, *identity])])
    rows = _with_hot_facts(df, keys, rank, searched)
    if ties_are_copies:
        rows, identity = rows.drop(ROW_FILE, ROW_INDEX), []
    rows = spread_by_key(rows, [*keys, "_place"], n_rows)
    in_order = Window.partitionBy(*keys, "_place").orderBy(*order, *identity)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        *[c for c in df.columns if c in rows.columns],
        F.coalesce("_hot_repeated", F.count(F.lit(1)).over(whole) > 1).alias(duplicate_flag),
        F.coalesce("_hot_first", F.row_number().over(in_order) == 1).alias(survivor_flag),
    )


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when the DataFrame has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a fact to a lookup table, broadcasting the lookup only after a size check.

    With ``max_rows`` given, the lookup is counted (up to one row past the
    limit) and broadcast when it fits; ``max_rows=0`` means the caller has
    already checked the size. Past the limit, or with no limit, the join is
    planned normally and adaptive execution picks broadcast or a shuffle
    from the measured size at run time.
    """
    if max_rows == 0 or (max_rows is not None and fits(lookup, max_rows)):
        lookup = F.broadcast(lookup)
    return fact.join(lookup, on, how)
