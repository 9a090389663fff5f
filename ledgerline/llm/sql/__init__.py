"""Reference SQL (DuckDB dialect) for jobs over text collections, over the tables as views."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
