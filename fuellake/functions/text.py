"""Text cleaning expressions shared by every source.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capital letters with marks that the source files use, and the plain letters they stand for.
MARKED = "ÁÀÃÂÄÉÈÊËÍÌÎÏÓÒÕÔÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# The unbranded retail label, after cleaning.
UNBRANDED_LABEL = "BANDEIRA BRANCA"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Null as '', upper case, marks taken off the listed letters, outer spaces trimmed.

    Inner spaces and punctuation are kept, so ``" São  João "`` becomes
    ``"SAO  JOAO"``.
    """
    return F.trim(F.translate(F.upper(F.coalesce(col_of(c), F.lit(""))), MARKED, PLAIN))


def match_key(c: str | Column) -> Column:
    """The runs of A-Z0-9 in the cleaned text, one space apart.

    Unifies spellings of one company: ``Açaí Energia S.A.`` and
    ``ACAI  ENERGIA S/A`` both give ``ACAI ENERGIA S A``.
    """
    return F.trim(F.regexp_replace(clean_text(c), "[^A-Z0-9]+", " "))


def digits_only(c: str | Column) -> Column:
    """Digits of a tax id or code; null gives ''."""
    return F.regexp_replace(F.coalesce(col_of(c), F.lit("")), r"[^0-9]", "")


def is_state_code(c: str | Column) -> Column:
    """True when the value is exactly two capital letters A-Z (null is false)."""
    return F.coalesce(col_of(c).rlike(r"^[A-Z]{2}$"), F.lit(False))
