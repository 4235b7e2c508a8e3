"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each file contains one ``SELECT`` over the input tables and the results of other files. Dependencies on other files
are declared with lines of the form ``-- uses: a, b``.
"""

from collections.abc import Collection
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str, stored_tables: Collection[str] = ()) -> str:
    """Build a single statement for a query, inlining its dependencies as CTEs unless they are in ``stored_tables``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and cte_name not in stored_tables:
            sql = files(__name__).joinpath(f"{cte_name}.sql").read_text()
            for line in sql.splitlines():
                for dependency in (
                    line.removeprefix(_USES_PREFIX).split(",")
                    if line.startswith(_USES_PREFIX)
                    else ()
                ):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
