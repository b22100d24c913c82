"""A bitmap of fixed size that tells which ids are surely not in a table.

A join that keeps few documents would shuffle all texts to find them.  With the bitmap, nearly all others are left out
where they are read.  It has ``BITS`` bits however many ids there are; the more ids, the more others pass, so an exact
join must follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 1 << 26
# Bits of one value of ``bitmap_construct_agg``.
_PART = 1 << 15


class IdFilter:
    """Bitmap of the ids in a table with the single column ``doc_id``."""

    def __init__(self, ids: DataFrame) -> None:
        parts = (ids.select(self.slot("doc_id").alias("slot")).groupBy(F.floor(F.col("slot") / _PART).alias("part"))
                 .agg(F.bitmap_construct_agg(F.col("slot") % _PART).alias("bits")).collect())
        bitmap = np.zeros((BITS // _PART, _PART // 8), np.uint8)
        for part, bits in parts:
            bitmap[part] = np.frombuffer(bits, np.uint8)
        self.bitmap = ids.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @staticmethod
    def slot(column: str) -> Column:
        """Place of an id in the bitmap."""
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))

    def is_set(self, slots: np.ndarray) -> np.ndarray:
        """Whether each slot is taken."""
        return (self.bitmap.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def may_contain(ids: DataFrame) -> Callable[[str], Column]:
    """For a table with the single column ``doc_id``: a function that makes the condition "may be in it" of a column."""
    known = IdFilter(ids)

    @pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        return pd.Series(known.is_set(slots.to_numpy()))

    return lambda column: is_set(known.slot(column))
