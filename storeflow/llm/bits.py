"""Sets of fixed size that every task can hold, whatever the size of the tables they stand for."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.keys import KEY_BITS, PAGE, key_pages, key_slot


def bit_filter(slots: DataFrame, name: str, bits: int) -> Broadcast:
    """The numbers in column ``name``, below ``bits``, as a bit set of fixed size for every task."""
    out = np.zeros(bits // 8, np.uint8)
    for row in key_pages(slots, name).toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        out[row["page"] * PAGE // 8 :][: len(part)] = part
    return slots.sparkSession.sparkContext.broadcast(out)


def in_filter(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 != 0


def key_filter(key: Column, table: DataFrame) -> Broadcast:
    """The ``key`` values of ``table`` as a bit set of fixed size; a value outside it is not among them."""
    return bit_filter(table.select(key_slot(key).alias("slot")), "slot", KEY_BITS)


def maybe_in(held: Broadcast, value: Column) -> Column:
    """Whether ``value`` may be among the keys of a :func:`key_filter`; false only if it is not.

    Lets most rows of a large table skip a join. The fuller the set, the more
    rows take part in vain, but none is lost.
    """

    @F.pandas_udf("boolean")
    def check(slot):
        return slot.__class__(in_filter(held.value, slot.to_numpy()))

    return check(key_slot(value))
