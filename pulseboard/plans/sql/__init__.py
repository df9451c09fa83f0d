"""DuckDB SQL stating what each job returns, used to check the Spark jobs.

Each `<name>.sql` file computes the named job's result over tables registered as views
under their own names, with rows sharing an id counted once.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
