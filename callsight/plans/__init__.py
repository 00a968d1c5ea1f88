"""Jobs over the stored tables: each reads its inputs under one base folder and
returns the result as a DataFrame.

Several jobs also carry a reference statement in ``sql/`` (DuckDB dialect, over
views named after the input tables) that states the same result declaratively;
the test suite compares each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
