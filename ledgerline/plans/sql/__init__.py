"""Reference SQL (DuckDB dialect) that states what some jobs return, over the extract tables as views.

Each file is named for what it computes; tests run it in DuckDB and compare
with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
