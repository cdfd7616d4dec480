"""Evaluate an expensive expression once per row, even when a filter on its result follows.

Catalyst pushes a filter below the projection that computes a value it tests,
substituting the expression into the filter; for expressions that are not
code-generated (JSON parsing, higher-order array folds) the value is then computed
twice per row. A one-row generator (``explode`` of a one-element array) produces
the value instead, and filters on a generator's output stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """The value of ``expr`` as a generator output; use as the single generator of a ``select``."""
    return F.explode(F.array(expr))
