"""Keep derived columns computed once when later steps filter on them.

The optimizer pushes a filter below the projection that derives its
columns, pasting the derivations into the filter; with a long validation
chain (every field of a parsed line) that repeats all parsing in the filter
and can outgrow generated code. Emitting the row through a one-element
``inline`` generator makes its columns generator outputs, which filters
read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, derived once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
