"""Find toxic passages as the stretches of a text whose words speak most for toxicity.

Words get log-odds between toxic and clean texts, smoothed by a Dirichlet
prior that follows their overall frequency. One pass over a text finds every
maximal-scoring stretch. How high the best stretch of a clean text of the
same length would score by chance follows an extreme-value law, which turns
scores into probabilities that are comparable across lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import words_of
from storeflow.llm.decontamination import LOWER, UPPER
from storeflow.llm.hashing import NOT_LETTERS, byte_values, chunks, hash_words

#: Labelled texts of each class that the model is fitted on, the first by hash of their id.
SAMPLE_ROWS = 20_000
#: Words that the prior weighs as much as, and the least log-odds in standard errors that a word needs.
PRIOR_WORDS, MIN_Z = 10_000.0, 4.0
#: Stretches less likely than this to arise in a clean text are reported.
SIGNIFICANT = 0.01

GAP = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
VALUES = byte_values(NOT_LETTERS, fold=True)


@dataclass
class ToxicityModel:
    """Word hashes with their log-odds, the score of any other word, and the two calibrations."""

    hashes: np.ndarray
    weights: np.ndarray
    other: float
    decay: float = 1.0
    rate: float = 0.1
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, at: np.ndarray, weight: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal-scoring stretches, given the places and weights of the words that speak for toxicity.

        Each stretch keeps the running total before and after it; a new one
        swallows earlier ones as long as that raises its score. Each also knows
        the last one before it that began lower, so none is looked at again and
        the time grows in line with the text.
        """
        found: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, -1
        for i, w in zip(at.tolist(), weight.tolist()):
            total += (i - last - 1) * self.other
            new = (i, i + 1, total, total := total + w)
            last = i
            j = len(found) - 1
            while True:
                while j >= 0 and found[j][2] >= new[2]:
                    j = found[j][4]
                if j < 0 or found[j][3] >= new[3]:
                    break
                new, before = (found[j][0], new[1], found[j][2], new[3]), found[j][4]
                del found[j:]
                j = before
            found.append((*new, j))
        return [(a, b, high - low) for a, b, low, high, _ in found]

    def chance(self, score: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Probability that the best stretch of a clean text of ``n`` words scores so high."""
        return -np.expm1(-self.rate * n * np.exp(-self.decay * score))

    def evidence(self, score: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(score > 0, -np.log(np.maximum(self.chance(score, np.maximum(n, 1)), 1e-30)), 0.0)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.offset)))


def find_passages(docs: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep``, then ``n_words``, ``best``, ``passages`` and ``score`` for each whole text.

    ``passages`` lists the first and last word, score and chance of every
    significant stretch; ``best`` is the highest score of any stretch, 0 where
    no word speaks for toxicity. ``score`` is the probability that the text is
    toxic. Null and empty texts have no words and the lowest score.
    """
    kept = docs.select(*keep, docs[text].alias("_text"))
    fields = kept.columns[:-1]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("chance", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch.column(len(fields)).to_pylist()
            sizes, best, passages = np.zeros(len(texts)), np.zeros(len(texts)), [[] for _ in texts]
            for a, b in chunks(texts):
                words = hash_words(texts[a:b], VALUES)
                sizes[a:b] = np.diff(words.bounds)
                if not len(m.hashes):
                    continue
                slot = np.minimum(np.searchsorted(m.hashes, words.hashes), len(m.hashes) - 1)
                hits = np.flatnonzero(m.hashes[slot] == words.hashes)
                cut = np.searchsorted(hits, words.bounds)
                for i in np.flatnonzero(np.diff(cut)).tolist():
                    own = hits[cut[i] : cut[i + 1]]
                    parts = m.segments(own - words.bounds[i], m.weights[slot[own]])
                    best[a + i] = max(p[2] for p in parts)
                    chance = m.chance(np.array([p[2] for p in parts]), sizes[a + i])
                    passages[a + i] = [
                        {"start": p[0], "end": p[1], "score": p[2], "chance": c}
                        for p, c in zip(parts, chance.tolist())
                        if c <= SIGNIFICANT
                    ]
            score = m.probability(m.evidence(best, sizes))
            columns = [pa.array(sizes.astype(np.int64)), pa.array(best), pa.array(passages, pa.list_(passage)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *columns], [*fields, "n_words", "best", "passages", "score"]
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(
        run,
        f"{columns}, n_words bigint, best double, "
        "passages array<struct<start:int,end:int,score:double,chance:double>>, score double",
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit words and calibrations on labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``SAMPLE_ROWS``
    texts of each class are used. Without toxic or clean ones no word counts,
    and every text gets the same low score.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order).limit(SAMPLE_ROWS)
    sample = sample.unionAll(known.where("toxic = 0").orderBy(order).limit(SAMPLE_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    words = texts.select("toxic", F.explode(words_of(F.translate("text", UPPER, LOWER), GAP)).alias("word"))
    toxic, total = F.sum("toxic"), F.count(F.lit(1))
    counts = words.groupBy("word").agg(toxic.alias("t"), total.alias("n"))
    sums = counts.agg(F.sum("t"), F.sum("n")).first()
    if not sums[1] or not sums[0] or sums[0] == sums[1]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0, offset=-4.0)
    all_toxic, all_clean = float(sums[0]), float(sums[1] - sums[0])
    prior = F.col("n") * PRIOR_WORDS / float(sums[1])
    a, b = F.col("t") + prior, F.col("n") - F.col("t") + prior
    odds = F.log(a / (all_toxic + PRIOR_WORDS - a)) - F.log(b / (all_clean + PRIOR_WORDS - b))
    telling = counts.select("word", "t", "n", odds.alias("w"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
    rows = telling.where((F.col("z") >= MIN_Z) & (F.col("w") > 0)).orderBy("word").collect()
    # Any other word speaks slightly against toxicity, since toxic texts hold fewer of them.
    in_toxic = min(sum(r["t"] for r in rows) / all_toxic, 0.5)
    in_clean = min(sum(r["n"] - r["t"] for r in rows) / all_clean, 0.5)
    other = min(float(np.log((1 - in_toxic) / (1 - in_clean))), -1e-3)
    hashes = hash_words([" ".join(r["word"] for r in rows)], VALUES).hashes
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], np.array([r["w"] for r in rows])[order], other)
    return _calibrated(model, texts)


def _calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law on clean texts, then a logistic curve on all."""
    found = find_passages(texts, model, ["toxic"]).select("toxic", "n_words", "best").toPandas()
    label, n, best = (found[c].to_numpy(float) for c in ("toxic", "n_words", "best"))
    clean = (label == 0) & (n > 0)
    # With log-odds as scores the law decays by one per unit; its rate is the maximum-likelihood one.
    model.rate = float(clean.sum() / np.maximum(np.sum(n[clean] * np.exp(-model.decay * best[clean])), 1e-9))
    x = np.column_stack([np.log1p(model.evidence(best, n)), np.ones(len(n))])
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curve, x.T @ (label - p) - 1e-3 * beta)
    model.slope, model.offset = float(beta[0]), float(beta[1])
    return model
