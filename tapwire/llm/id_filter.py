"""A bit table of fixed size that tells which 64-bit names may be in a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_filter(names: DataFrame) -> np.ndarray:
    """A fixed 8 MB bit table that holds every given ``name``; other names seldom pass while there are few, and a join removes them."""
    bits = names.groupBy(F.expr("cast(name & 1048575 as int)").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(name, 20) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << 20, np.uint64)
    table[np.asarray(bits["at"])] = np.asarray(bits["bits"], np.int64).view(np.uint64)
    return table


def may_hold(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each name passes the filter."""
    names = names.view(np.uint64)
    return (table[names & np.uint64(1048575)] >> (names >> np.uint64(20) & np.uint64(63)) & np.uint64(1)).astype(bool)
