"""Make dirty copies of clean tables: NULL cells, swapped columns, wrong-typed values.

The faults are the ones cleaning jobs must survive. Every draw is a hash of
the seed, the fault, the column and the row's content (``row_key``), so a
dirty copy is reproducible per seed and row at any partitioning. Each fault
is a per-cell or per-row probability, applied in one narrow projection.
Output columns are all text, as dirty files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from storeflow.operators.synth import WORDS, uniform


def row_key(df: DataFrame) -> Column:
    """A key of each row built from all of its values."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def as_text(df: DataFrame) -> list[Column]:
    """Every column as text; dates as ``yyyy-MM-dd``."""
    return [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]


def inject_nulls(df: DataFrame, p: float = 0.07, seed: int = 7) -> DataFrame:
    """Each cell independently becomes NULL with probability ``p``; the rest as text."""
    key = row_key(df)
    return df.select(
        *[
            F.when(uniform(seed, f"null/{c}", key) < p, F.lit(None).cast("string"))
            .otherwise(F.col(f"`{c}`").cast("string"))
            .alias(c)
            for c in df.columns
        ]
    )


def inject_swaps(df: DataFrame, p: float = 0.07, seed: int = 7) -> DataFrame:
    """In rows chosen with probability ``p``, two distinct random columns exchange values."""
    cols = df.columns
    width = len(cols)
    key = row_key(df)
    chosen = uniform(seed, "swap/row", key) < p
    first = F.floor(uniform(seed, "swap/a", key) * width).cast("int")
    second = F.pmod(first + 1 + F.floor(uniform(seed, "swap/b", key) * (width - 1)).cast("int"), F.lit(width))
    values = F.array(*as_text(df))
    out = []
    for i, c in enumerate(cols):
        own = F.col(f"`{c}`").cast("string")
        out.append(
            F.when(chosen & (first == i), F.get(values, second))
            .when(chosen & (second == i), F.get(values, first))
            .otherwise(own)
            .alias(c)
        )
    return df.select(*out)


def inject_type_errors(df: DataFrame, p: float = 0.07, seed: int = 7) -> DataFrame:
    """Numeric cells become a word, text and date cells a decimal number, each with probability ``p``.

    One word is drawn per numeric column and used for all its damaged cells;
    the numbers lie between 0 and 1000 and are written with six decimals.
    """
    key = row_key(df)
    out = []
    for field in df.schema.fields:
        c = field.name
        hit = uniform(seed, f"type/{c}", key) < p
        if isinstance(field.dataType, NumericType):
            word_index = sum(ord(ch) for ch in f"{seed}/{c}") % len(WORDS)
            junk = F.lit(WORDS[word_index])
        else:
            junk = F.format_string("%.6f", uniform(seed, f"number/{c}", key) * 1000)
        out.append(F.when(hit, junk).otherwise(F.col(f"`{c}`").cast("string")).alias(c))
    return df.select(*out)


def make_dirty(df: DataFrame, p: float = 0.07, seed: int = 7) -> DataFrame:
    """Type errors, then swaps, then NULLs, each at rate ``p``, as text columns."""
    typed = inject_type_errors(df, p, seed)
    return inject_nulls(inject_swaps(typed, p, seed + 1), p, seed + 2)
