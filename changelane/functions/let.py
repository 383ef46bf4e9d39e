"""Naming an intermediate value, so that an expression which uses it often holds and computes it once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, build: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(value), build), F.lit(0))
