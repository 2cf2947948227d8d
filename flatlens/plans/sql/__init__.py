"""Independent reference implementations of the queries in DuckDB SQL, over views named after the sources.

``NAME.sql`` defines the query of that name. It may depend on other queries and on the CTEs in ``shared/``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query with a SQL file, inlining its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }

    def resolve_ctes(name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return [*(cte for table in dependencies for cte in resolve_ctes(table)), name]

    def build_statement(name: str) -> str:
        cte_sql = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_ctes(name))
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    return {
        path.stem: build_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }
