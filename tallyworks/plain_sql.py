"""Reference implementations of the queries in DuckDB SQL, used as an independent check on the Spark jobs.

Each statement is in a `.sql` file next to the corresponding Spark code and expects the raw tables as views. The
statements favour obvious correctness over performance.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RECORDS_SQL_PATH = _PACKAGE_DIR / "sources" / "records.sql"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _RECORDS_SQL_PATH
    }


def list_statement_names() -> list[str]:
    """List the names of the queries that have a reference SQL statement."""
    return list(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a query's SQL statement, prefixed with the shared definitions of the parsed records."""
    return f"{_RECORDS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{_find_sql_files()[name].read_text(encoding='utf-8')})"
