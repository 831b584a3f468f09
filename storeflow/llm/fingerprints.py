"""Short fingerprints that tell how much of one document another holds, however unequal their lengths.

Fingerprints of a fixed number of hashes compare well only between documents
of similar size: next to a book, a quoted page vanishes. Here every shingle
whose hash lies below a fixed threshold is kept, so a fingerprint grows with
its text, the same shingles are kept in every document, and the share of a
short text that a long one holds can be read off directly. Fingerprints of
parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.llm.hashing import release_memory
from storeflow.llm.near_duplicates import shingle_sets

#: Shingle hashes are numbers of 31 bits; those below this one are kept, one in eight.
THRESHOLD = 1 << 28


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """The kept hashes in order; a set without any keeps its least one, so that short texts can be told apart."""
    short = np.unique((shingles >> np.uint64(33)).astype(np.int32))
    return short[: max(1, int(np.searchsorted(short, THRESHOLD)))]


def fingerprints(docs: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, then a fingerprint for each text column in ``texts``, under the name given there.

    Shingles are five consecutive words, A-Z counting as a-z; a text of fewer
    words is one shingle. Null texts and those without words have an empty
    fingerprint. Equal texts have equal fingerprints, in repeated rows too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([fingerprint(s) for s in shingle_sets(column.to_pylist())], pa.list_(pa.int32()))
                for column in batch.columns[len(keep) :]
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], [*keep, *texts.values()])
        release_memory()

    prints = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in texts.values()]
    schema = T.StructType([*(docs.schema[c] for c in keep), *prints])
    bodies = [docs[c].alias(f"_text{i}") for i, c in enumerate(texts)]
    return docs.select(*keep, *bodies).mapInArrow(run, schema)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' shingles together."""
    both = F.array_sort(F.array_union(a, b))
    kept = F.filter(both, lambda x: x < THRESHOLD)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other holds too; two empty ones are alike."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """The kept hashes as decimal numbers with a blank between them."""
    return F.array_join(fingerprint.cast("array<string>"), " ")
