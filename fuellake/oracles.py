"""DuckDB SQL that states what some jobs return, kept beside the operators as .sql files.

Each file ``fuellake/operators/sql/<job>.sql`` reads the raw tables as views
named after them and returns the job's rows; the tests compare the Spark job
with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "operators" / "sql"
# Macros shared by the statements (text cleaning and parsing), run first.
PRELUDE = SQL_FOLDER / "macros.sql.in"


def oracle_statements() -> dict[str, str]:
    """Job name to SQL text (macros first, then the query), for every job that has one."""
    prelude = PRELUDE.read_text()
    return {p.stem: prelude + "\n" + p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
