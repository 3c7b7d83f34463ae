"""Load the SQL statements that state what a job returns (DuckDB dialect)."""

from __future__ import annotations

from importlib import resources


def statement(job: str) -> str:
    return resources.files("meteoflow.plans").joinpath(f"{job}.sql").read_text(encoding="utf-8")


def available() -> dict[str, str]:
    """All statements, keyed by job name."""
    out = {}
    for entry in resources.files("meteoflow.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
