"""DuckDB reference queries over the input tables, one per job. Tests compare each job's output with its query's.

Each SQL file is named after its job. CTEs used by several files live in ``shared``; a file
declares its dependencies on the first line, as in ``-- uses: a, b``.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the query in ``name``.sql and prepend the shared CTEs it depends on."""
    ctes: dict[str, str] = {}
    body = _read_with_dependencies(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _read_with_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL, recursively adding the CTEs it uses to ``ctes`` in dependency order."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    header = re.match(r"-- uses: (.*)", sql)
    for cte_name in header[1].split(", ") if header else ():
        if cte_name not in ctes:
            ctes[cte_name] = _read_with_dependencies(f"shared/{cte_name}", ctes)
    return sql
