"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, schema: str) -> Column:
    """Encode a small nested value as a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it in a function that runs for each array element."""
    return F.transform(F.array(value), body)[0]
