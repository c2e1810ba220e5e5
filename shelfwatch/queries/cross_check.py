"""Reference DuckDB SQL for cross-checking query results against the dataset's tables."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_cross_check_sql(name: str) -> str:
    """Load a query's SQL, prepending the dependencies listed in ``-- uses:`` lines as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in (
            " ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
