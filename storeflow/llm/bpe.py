"""Byte-pair encoding and decoding of whole texts, by proposal and check.

Merging a word step by step is slow in Python. Most words, though, are also
encoded rightly by taking the longest known token again and again. A token
sequence is the true encoding exactly if no merge would ever cross the border
of two neighbours, and that can be checked for all neighbours of all new
words at once. Only words that fail the check are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storeflow.llm.hashing import release_memory

#: White space as Unicode has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Numbers other than decimal digits, such as fractions and Roman numerals.
NUMBERS = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) in ("Nl", "No"))
NUMBER_SET = frozenset(NUMBERS)


def word_pattern(numbers: str = "") -> re.Pattern:
    """How byte-level vocabularies part a text into words before merging.

    Short English endings, letters, numbers or other characters with at most
    one blank before them, and runs of white space. ``numbers`` are the
    characters to tell from letters besides the decimal digits.
    """
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_{numbers}]+| ?[\d{numbers}]+| ?(?:[^\w{SPACE}]|_)+"
        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


#: Bytes of encoded words that a task remembers, about what each takes besides, and characters taken up at once.
MEMORY, PER_WORD, CHUNK = 64_000_000, 250, 1_000_000
NEVER = 1 << 40
#: Bytes of a word that is merged with a queue.
LONG = 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, by letter.

    Printable Latin-1 characters stand for themselves, the other bytes in
    their order for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The tokens of one tokenizer file, which is all that decoding needs."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.ids = {bytes(letters[c] for c in token): i for token, i in vocab.items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            self.ids.pop(content.encode(), None)
        self.bytes_of = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for raw, i in [*self.ids.items(), *((c.encode(), i) for c, i in self.special.items())]:
            self.bytes_of[i] = raw

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class BytePairCoder(Vocabulary):
    """Encodes and decodes with the merges of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        super().__init__(spec)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that absorb blanks or need whole words are not supported")
        size = len(self.bytes_of)
        self.rank = np.full(size, -1)
        self.left, self.right = np.zeros(size, int), np.zeros(size, int)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[left, right] = rank, whole
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
        codes = np.array([a << 32 | b for a, b in self.merges])
        order = np.argsort(codes)
        self.pair_codes = codes[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()])[order]
        self.byte_ids = np.array([self.ids[bytes([i])] for i in range(256)])
        self.wholes = np.array([whole for _, whole in self.merges.values()])
        self.longest: dict[bytes, int] = {}
        for raw in self.ids:
            self.longest[raw[:2]] = max(self.longest.get(raw[:2], 0), len(raw))
        self.words, self.words_and_numbers = word_pattern(), word_pattern(NUMBERS)
        self.maybe_number = re.compile(f"[{''.join(c for c in NUMBERS if c < chr(1 << 16))}\U00010000-\U0010ffff]")
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.held = 0

    def part(self, text: str) -> list[str]:
        """The words of a text; the long list of odd numbers is only tried where one occurs."""
        odd = self.maybe_number.search(text) and not NUMBER_SET.isdisjoint(text)
        return (self.words_and_numbers if odd else self.words).findall(text)

    def propose(self, word: bytes) -> list[int]:
        """Tokens by longest match from the left."""
        found, at, end, ids, longest = [], 0, len(word), self.ids, self.longest.get
        while at < end:
            stop = min(end, at + longest(word[at : at + 2], 1))
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between each left token and its right neighbour.

        Both tokens are taken apart again, the later merge first. Whenever the
        pieces at the border could have merged before the merge just undone,
        the pair cannot stand side by side.
        """
        good = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.full(len(left), NEVER)
        left, right = left.copy(), right.copy()
        while len(rows):
            crossing = self.pair_rank(left, right)
            good[rows[crossing < limit]] = False
            a, b = self.rank[left], self.rank[right]
            go = (crossing >= limit) & (np.maximum(a, b) >= 0)
            rows, left, right, a, b = (x[go] for x in (rows, left, right, a, b))
            # Of two equal merges the one further left comes first.
            limit = np.where(a > b, a, b + 1)
            left, right = np.where(a > b, self.right[left], left), np.where(a > b, right, self.left[right])
        return good

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == code, self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word by merging its best-ranked pair, the first of equals, until none is left.

        All words take each step together.
        """
        flat = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        of = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[list[int]] = [[] for _ in words]
        while len(flat):
            rank = np.full(len(flat), NEVER)
            rank[:-1] = np.where(of[:-1] == of[1:], self.pair_rank(flat[:-1], flat[1:]), NEVER)
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            lengths = np.diff(starts, append=len(flat))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            ready = least == NEVER
            for i, a, n in zip(of[starts].tolist(), starts.tolist(), lengths.tolist()):
                if ready[a]:
                    done[i] = flat[a : a + n].tolist()
            hits = np.flatnonzero((rank == least) & ~ready)
            hits = hits[np.diff(of[hits], prepend=-1) != 0]
            flat[hits] = self.wholes[rank[hits]]
            stay = ~ready
            stay[hits + 1] = False
            flat, of = flat[stay], of[stay]
        return done

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, with a queue: searching it again for each merge would take the square of its length."""
        tokens: list[int | None] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [
            (*self.merges[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges
        ]
        queue = [(rank, i, whole, a, b) for rank, whole, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, whole, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = whole, None
            after[i] = after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (pair := (tokens[k], tokens[after[k]])) in self.merges:
                    rank, new = self.merges[pair]
                    heapq.heappush(queue, (rank, k, new, *pair))
        return [t for t in tokens if t is not None]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before and remember them as packed ids."""
        raw = [w.encode() for w in words]
        proposed = [self.propose(w) for w in raw]
        flat = np.array([t for tokens in proposed for t in tokens], dtype=np.int64)
        ends = np.cumsum([len(tokens) for tokens in proposed])
        inner = np.ones(max(len(flat) - 1, 0), bool)
        inner[ends[:-1] - 1] = False  # the last token of a word and the first of the next
        borders = np.flatnonzero(inner)
        pairs, which = np.unique(flat[borders] << 32 | flat[borders + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        failed = np.unique(np.searchsorted(ends, borders[~good], side="right")).tolist()
        short = [i for i in failed if len(raw[i]) <= LONG]
        for i, tokens in zip(short, self.merge([raw[i] for i in short])):
            proposed[i] = tokens
        for i in failed:
            if len(raw[i]) > LONG:
                proposed[i] = self.merge_long(raw[i])
        packed = np.array([t for tokens in proposed for t in tokens], "<u4").tobytes()
        ends = [0, *(4 * n for n in accumulate(map(len, proposed)))]
        self.known.update((word, packed[a:b]) for word, a, b in zip(words, ends, ends[1:]))
        self.held += len(packed) + sum(map(len, raw)) + PER_WORD * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        pieces: list[list[str]] = []
        for text in texts:
            parts = self.split.split(text) if self.split else [text]
            pieces.append([w for p in parts for w in ([p] if p in self.special else self.part(p))])
        if self.held > MEMORY:
            self.known.clear()
            self.held = 0
        if not self.known:
            self.known.update((c, np.array([i], "<u4").tobytes()) for c, i in self.special.items())
        if new := list({w for words in pieces for w in words if w not in self.known}):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]


@lru_cache(maxsize=1)
def _coder(definition: str) -> BytePairCoder:
    return BytePairCoder(definition)


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in parts of about ``CHUNK`` characters, each with the number of its first row."""
    first, chunk, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        chunk.append(text)
        size += len(text)
        if size > CHUNK:
            yield first, chunk
            first, chunk, size = i + 1, [], 0
    if chunk:
        yield first, chunk


def encode(docs: DataFrame, keep: list[str], tokenizer: str | None = None, text: str = "text", decoded: str | None = None) -> DataFrame:
    """The columns ``keep``, then ``ids`` (array of int) and ``ids_sha256`` of each whole text.

    Null texts count as empty and have no ids. ``ids_sha256`` is the digest
    of the ids as little-endian 32-bit numbers, to compare token files by.
    ``decoded`` names one more column, for the text that the ids are decoded
    to again, as a check. Every row is encoded by itself, repeated ones too.
    The tokenizer file is read once here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    names = [*keep, "ids", "ids_sha256", *([decoded] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for first, texts in _chunks(batch.column(len(keep))):
                packed = coder.encode(texts)
                offsets = np.cumsum([0, *(len(x) // 4 for x in packed)])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                columns = [ids, pa.array([hashlib.sha256(x).hexdigest() for x in packed], pa.string())]
                if decoded:
                    columns.append(pa.array([coder.decode(np.frombuffer(x, "<i4")) for x in packed], pa.string()))
                kept = batch.slice(first, len(texts)).columns[: len(keep)]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names)
        release_memory()

    texts = [T.StructField(name, T.StringType()) for name in names[len(keep) + 1 :]]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("ids", T.ArrayType(T.IntegerType())), *texts])
    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, schema)


def decode(tokens: DataFrame, keep: list[str], tokenizer: str | None = None, ids: str = "ids") -> DataFrame:
    """The columns ``keep``, then ``text`` decoded from ``ids``; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _vocabulary(shared.value)
        for batch in batches:
            rows = batch.column(len(keep))
            texts = pa.array([coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], [*keep, "text"])

    schema = T.StructType([*(tokens.schema[c] for c in keep), T.StructField("text", T.StringType())])
    return tokens.select(*keep, tokens[ids].alias("_ids")).mapInArrow(run, schema)
