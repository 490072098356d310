"""Exact quantiles and exact rounding, expressed with built-in Spark operators.

``exact_quantiles`` never gathers a group's values into one task: it first
counts rows per (group, value) with a partially aggregated ``groupBy``, so a
hot group costs no more than its number of distinct values, then walks the
cumulative counts with a window over those distinct values only.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuellake.functions.text import col_of
from fuellake.operators.keys import spread_by_key


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, str | Decimal],
    n_rows: int | None = None,
) -> DataFrame:
    """Lower quantiles per group: Q(p) is the least value v with count(x <= v) >= p * n.

    So the median of 1, 2, 3, 4 is 2. ``probs`` maps an output column name to
    p, given as a decimal string so the comparison with p * n is exact.
    Null values are ignored. Returns one row per group with a non-null value,
    with the value column's own type. ``n_rows``, about the number of rows, decides how
    many tasks rank the distinct values.
    """
    keys = list(group_cols)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count(F.lit(1)).alias("_q_rows"))
    )
    ordered = Window.partitionBy(*keys).orderBy(value_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = spread_by_key(counts, keys, n_rows).select(
        *keys,
        value_col,
        F.sum("_q_rows").over(running).alias("_q_cum"),
        F.sum("_q_rows").over(whole).alias("_q_n"),
    )
    picks = [
        F.min(
            F.when(F.col("_q_cum") >= F.col("_q_n") * F.lit(Decimal(str(p))), F.col(value_col))
        ).alias(name)
        for name, p in probs.items()
    ]
    return ranked.groupBy(*keys).agg(*picks)


def round_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a double.

    Computed with exact integer division on the decimal or integer inputs, so
    a ratio lying exactly on a half rounds away from zero and one lying just
    below it does not. Null when den is 0 or either side is null.
    """
    n = col_of(num)
    d = col_of(den)
    scale = 10**places
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    # a - a % b is an exact multiple of b, so this division has no rounding.
    q = (a - a % b) / b
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double from decimal inputs; null when den is 0 or null."""
    n = col_of(num)
    d = col_of(den)
    return F.when(d != 0, (n / d).cast("double"))


def round_half_away(c: str | Column, places: int) -> Column:
    """Spark's round: half away from zero on decimals and on a double's shortest decimal form."""
    return F.round(col_of(c), places)
