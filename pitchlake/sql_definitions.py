"""Load the reference DuckDB SQL that defines each query's expected result over the feed tables.

The statements live in a ``sql`` directory next to the queries. They are written for clarity rather than scale,
and the tests compare the Spark jobs against them. Shared CTEs live in ``sql/shared``; a statement declares
its dependencies in a line such as ``-- uses: distinct_events, latest_matches``.
"""

import re
from pathlib import Path

LIBRARY_SQL_DIRS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def load_sql_definitions(*sql_dirs: Path) -> dict[str, str]:
    """Return the statements in ``sql_dirs`` keyed by name, each with the shared CTEs it depends on prepended."""
    shared_files = (
        file
        for sql_dir in (*LIBRARY_SQL_DIRS, *sql_dirs)
        for file in sql_dir.glob("shared/*.sql")
    )
    shared_ctes = {file.stem: file.read_text() for file in shared_files}

    def resolve_ctes(statement: str) -> dict[str, str]:
        ctes = {}
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
            for name in line.split(", "):
                ctes |= {**resolve_ctes(shared_ctes[name]), name: shared_ctes[name]}
        return ctes

    def prepend_ctes(statement: str) -> str:
        ctes_sql = ",\n".join(
            f"{name} AS (\n{body})" for name, body in resolve_ctes(statement).items()
        )
        return (
            f"WITH {ctes_sql}\nSELECT * FROM (\n{statement})" if ctes_sql else statement
        )

    return {
        file.stem: prepend_ctes(file.read_text())
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.glob("*.sql"))
    }
