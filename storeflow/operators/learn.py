"""Learn a catalogue row's content type from its other fields.

A multinomial naive Bayes classifier, trained and applied with Spark joins
and aggregations: each row becomes a bag of field tokens (duration unit,
rating, genres, countries), token counts per class are one grouped
aggregation, and scoring is a join of row tokens with the per-token log
probabilities followed by a grouped sum. The token table is bounded by the
vocabulary, not by the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.catalog import ALLOWED_TYPES, name_list
from storeflow.operators.star import bounded_broadcast

LABELS = ALLOWED_TYPES


def row_tokens(rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` columns and one ``token`` per distinct field token of the row."""
    unit = F.lower(F.regexp_extract(F.col("duration"), r"([A-Za-z]+)\s*$", 1))
    number = F.regexp_extract(F.col("duration"), r"^\s*([0-9]+)", 1)
    size = F.when(number == "", F.lit("none")).when(number.cast("int") <= 9, F.lit("small")).otherwise(
        F.lit("large")
    )
    singles = [
        F.concat(F.lit("unit:"), unit),
        F.concat(F.lit("size:"), size),
        F.concat(F.lit("rating:"), F.coalesce(F.col("rating"), F.lit(""))),
    ]
    genres = F.transform(name_list(F.col("listed_in")), lambda g: F.concat(F.lit("genre:"), g))
    countries = F.transform(name_list(F.col("country")), lambda c: F.concat(F.lit("country:"), c))
    bag = F.array_distinct(F.concat(F.array(*singles), genres, countries))
    return rows.select(*key, F.explode(bag).alias("token"))


def train(rows: DataFrame, key: list[str], label: str = "label") -> tuple[DataFrame, dict]:
    """Per-token log probabilities for every label, and the label priors.

    Returns ``(token_table, priors)``; the token table has one row per token
    with a ``lp_<i>`` column per label, smoothed with add-one counts.
    """
    tokens = row_tokens(rows, key + [label])
    counts = tokens.groupBy("token").pivot(label, LABELS).agg(F.count(F.lit(1))).fillna(0)
    totals_row = counts.agg(
        *[F.sum(F.col(f"`{lab}`")).alias(f"t{i}") for i, lab in enumerate(LABELS)],
        F.count(F.lit(1)).alias("vocab"),
    ).first()
    label_counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total_rows = sum(label_counts.values())
    vocab = totals_row["vocab"]
    table = counts.select(
        "token",
        *[
            F.log((F.col(f"`{lab}`") + 1) / F.lit(totals_row[f"t{i}"] + vocab)).alias(f"lp_{i}")
            for i, lab in enumerate(LABELS)
        ],
    )
    model = {
        "priors": [math.log((label_counts.get(lab, 0) + 1) / (total_rows + len(LABELS))) for lab in LABELS],
        "unseen": [math.log(1 / (totals_row[f"t{i}"] + vocab)) for i in range(len(LABELS))],
    }
    return table, model


def predict(rows: DataFrame, key: list[str], table: DataFrame, model: dict) -> DataFrame:
    """``key`` columns and ``predicted`` label for every row.

    A few tokens (such as the duration unit) occur on a large share of the
    rows, so the token table, bounded by the vocabulary, is broadcast after a
    size check rather than joined by a shuffle on the token.
    """
    scored = (
        row_tokens(rows, key)
        .join(bounded_broadcast(table), "token", "left")
        .groupBy(*key)
        .agg(
            *[
                F.sum(F.coalesce(F.col(f"lp_{i}"), F.lit(model["unseen"][i]))).alias(f"s{i}")
                for i in range(len(LABELS))
            ]
        )
    )
    best: Column = F.lit(LABELS[0])
    top: Column = F.col("s0") + F.lit(model["priors"][0])
    for i in range(1, len(LABELS)):
        score = F.col(f"s{i}") + F.lit(model["priors"][i])
        best = F.when(score > top, F.lit(LABELS[i])).otherwise(best)
        top = F.greatest(top, score)
    return scored.select(*key, best.alias("predicted"))


def held_out(show_id: Column, folds: int = 5) -> Column:
    """True for the fold of rows kept out of training, chosen by show id."""
    return F.pmod(F.xxhash64(show_id), F.lit(folds)) == 0
