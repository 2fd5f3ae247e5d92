"""Columns that a corpus brings along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(documents: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but the used ones, so that none clashes with a column that an operator adds.

    Returns the documents and the selection that gives all columns their names back.
    """
    names = {x: x if x in used else f"own_{i}" for i, x in enumerate(documents.columns)}
    return documents.withColumnsRenamed(names), [F.col(name).alias(x) for x, name in names.items()]
