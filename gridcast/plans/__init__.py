"""End-to-end jobs built from the operators.

Some jobs have reference SQL (DuckDB dialect) in a `.sql` file beside their
code, stating what the job returns.

Each file computes one job's result over the input tables registered as views
under their own names.  The tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
