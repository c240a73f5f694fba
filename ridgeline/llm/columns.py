"""Names for working columns that leave those of any input table alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``frame`` is called so."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = "_" + name
    return name


def renamed(frame: DataFrame, *names: str) -> dict[str, str]:
    """New names for those columns of ``frame`` that an operator would replace by its own."""
    return {column: unused(frame, column.lower()) for column in frame.columns if column.lower() in names}


def back(new_names: dict[str, str]) -> dict[str, str]:
    """The renaming that undoes another."""
    return {new: old for old, new in new_names.items()}
