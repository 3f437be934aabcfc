"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the tables as views named after them
(``ad_views``, ``ad_clicks``, ...).  Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
