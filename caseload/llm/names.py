"""Column names for intermediate results beside a table's own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as no column of ``table`` has."""
    taken, out = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
