"""Reference SQL of the jobs, one ``.sql`` file per job, for checking results with DuckDB.

Each file computes what the job of the same name returns, over the input tables
registered as views under their own names, with the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
