"""Constant arrays in expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[float], kind: str) -> Column:
    """An array literal. Written as one text, so that long ones don't burden compiled code."""
    written = ",".join(map(repr, values))
    return F.split(F.lit(written), ",").cast(f"array<{kind}>") if written else F.array().cast(f"array<{kind}>")
