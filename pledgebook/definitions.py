"""Reference implementations of the jobs in plain DuckDB SQL.

Each package has one file per job in its ``sql`` folder. The queries are written for clarity, not
speed, and the tests compare job output against them. Shared CTEs are defined once, in
``sql/shared_relations.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_definitions(package: str) -> dict[str, str]:
    """Load the complete SQL queries of ``package`` by job name. They read the input table views."""
    sql_dir = files(package) / "sql"
    sql_files = sorted(sql_dir.iterdir(), key=str) if sql_dir.is_dir() else []
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in sql_files
    }


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` in a query that defines the shared CTEs it may reference."""
    shared_ctes = (files("pledgebook") / "sql" / "shared_relations.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"
