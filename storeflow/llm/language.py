"""Tell a text's language by how well it compresses with samples of each language.

Every language gets a raw-content zstandard dictionary of sample texts. A
text is compressed with each of them, and the language whose dictionary
leaves the fewest bytes wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts per language to make its dictionary from, and the bytes that it holds.
SAMPLE_ROWS, DICTIONARY_BYTES = 400, 110_000
#: Texts are compressed in pieces of so many bytes, or else a long text would serve as its own dictionary.
PIECE = 2_000
LEVEL = 3
#: Share of bytes that the best language must save over the second for a reliable answer.
MARGIN = 0.02
UNKNOWN = "und"

#: ASCII signs and digits become blanks; a dictionary should hold words only.
TO_BLANK = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _plain(text: str | None) -> bytes:
    """The words of a text in lower case, one blank between them; nothing for a text without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(TO_BLANK).split())


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id") -> dict[str, bytes]:
    """A dictionary of sample texts for each language value.

    At most ``SAMPLE_ROWS`` texts per language, the first by hash of key and
    text, reach the driver, of each no more than a dictionary can hold. They
    are found by their hashes alone, so no task gathers the texts of others.
    Null languages and texts are left out, and repeated rows count once.
    """
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    usable = usable.select(F.col(lang).alias("lang"), F.xxhash64(key, text).alias("turn"), F.col(text).alias("text"))
    order = Window.partitionBy("lang").orderBy("turn")
    first = usable.select("lang", "turn", F.row_number().over(order).alias("_rank")).where(F.col("_rank") <= SAMPLE_ROWS)
    last = first.groupBy("lang").agg(F.max("turn").alias("last"))
    # One row per language, for each of which the driver will hold a whole dictionary.
    sample = usable.join(F.broadcast(last), "lang").where("turn <= last").select("lang", "turn", F.substring("text", 1, DICTIONARY_BYTES).alias("text"))
    texts: dict[str, list[bytes]] = {}
    for row in sorted(set(sample.collect())):
        texts.setdefault(row["lang"], []).append(_plain(row["text"]))
    return {name: b" ".join(found)[:DICTIONARY_BYTES] for name, found in texts.items()}


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep``, then ``lang_pred``, ``score`` and ``reliable`` for each whole text.

    ``score`` is the share of bytes saved over the second-best language.
    Texts that are null or hold no letter are ``und`` with score 0, and so is
    everything if no language was learned. With one language learned it is
    the answer, never a reliable one.
    """
    kept = docs.select(*keep, docs[text].alias("_text"))
    fields = kept.columns[:-1]
    names = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False).compress)
        for batch in batches:
            found, scores = [], []
            for value in batch.column(len(fields)):
                plain = _plain(value.as_py())
                if not plain or not names:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                pieces = [plain[i : i + PIECE] for i in range(0, len(plain), PIECE)]
                sizes = sorted((sum(len(pack(p)) for p in pieces), name) for pack, name in zip(packers, names))
                found.append(sizes[0][1])
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 0.0)
            reliable = pa.array([s >= MARGIN for s in scores])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64()), reliable],
                [*fields, "lang_pred", "score", "reliable"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{columns}, lang_pred string, score double, reliable boolean")
