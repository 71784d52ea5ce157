"""DataFrame operators over the workforce tables.

Each operator takes DataFrames and returns a DataFrame; none reads or writes
files. Some have a DuckDB statement beside them (``<name>.sql``) that states
the same result over the stored tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what operator output ``name`` must hold."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
