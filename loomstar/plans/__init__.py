"""Jobs and reports built from the sources, operators and functions.

Some queries ship a DuckDB statement that states the same result
independently (``<query>.sql`` beside the code); the tests compare both.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = ("loomstar.plans", "loomstar.streaming")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    return sorted(p.name[:-4] for package in _PACKAGES for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))
