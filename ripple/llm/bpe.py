"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file.

Texts are split into words by the tokenizer's pattern. The distinct words of a
batch are encoded together: an index maps each pair of neighbouring tokens to
all places where it stands, and the pairs' merge ranks are applied in
ascending order, each to all its places at once, while the lists of the pairs
that appear or vanish beside a merge are kept up to date. Since no merge
crosses a word, this gives every word the tokens it would get on its own.

Added tokens such as ``<|endoftext|>`` in a text become their own ids. Null
and empty texts have no tokens. Decoding joins the tokens' bytes; bytes that
are not UTF-8 become replacement characters.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ripple.llm.batches import pieces
from ripple.session import ship_library

TOKENIZER_FILE = "byte_bpe_50k.json"

#: The word pattern of byte-level tokenizers.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that the pattern does not split like single spaces between words.
_WIDE_GAP = re.compile(r"\s \s|\s \Z")
# Distinct stretches of text whose tokens a task remembers.
REMEMBERED = 300_000
# Bytes of text whose words share one pair index.
TEXT_AT_ONCE = 4 << 20
# Neighbouring bytes whose merges are looked up at once.
PAIRS_AT_ONCE = 1 << 16
# Marks between words and in place of tokens that a merge took; no pair holds them.
GAP, TAKEN = 1 << 30, (1 << 30) + 1


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _from_the_left(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of occurrences of a pair of equal tokens, those that merge: in a run every second one, from its left."""
    run = np.concatenate([[True], after[at[:-1]] != at[1:]])
    begins = np.flatnonzero(run)
    within = np.arange(len(at)) - np.repeat(begins, np.diff([*begins, len(at)]))
    return at[within % 2 == 0]


class Tokenizer:
    """Vocabulary, merge ranks and added tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.pieces: dict[int, bytes] = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.of_byte = np.array([vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        #: By rank: the left side, the right side and the result of each merge.
        self.left, self.right, self.merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3).T
        self._pairs, self._ranks = np.unique(self.left << 32 | self.right, return_index=True)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces.update({i: text.encode() for text, i in self.added.items()})
        self._known: dict[str | tuple[str], bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, or -1."""
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[place] == pair, self._ranks[place], -1)

    def _merge(self, raw: bytes, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, by an index of all their pairs, and the place in ``raw`` where each begins.

        ``gaps`` are the places in ``raw`` before, between and behind the words.
        """
        tokens = self.of_byte[np.frombuffer(raw, np.uint8)]
        tokens[gaps] = GAP
        after = np.arange(1, len(tokens) + 1, dtype=np.int32)
        before = after - 2
        places: dict[int, list[np.ndarray]] = defaultdict(list)  # of the pair with each merge rank
        active: list[int] = []

        def enter(ranks: np.ndarray, at: np.ndarray) -> None:
            found = np.flatnonzero(ranks >= 0)
            if len(found):
                order = found[np.argsort(ranks[found], kind="stable")]
                ranks, at = ranks[order], at[order]
                cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
                for first, last in zip(cuts, cuts[1:]):
                    rank = int(ranks[first])
                    if rank not in places:
                        heapq.heappush(active, rank)
                    places[rank].append(at[first:last])

        for first in range(0, len(tokens) - 1, PAIRS_AT_ONCE):
            near = tokens[first:first + PAIRS_AT_ONCE + 1]
            enter(self._rank(near[:-1], near[1:]), np.arange(first, first + len(near) - 1, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = int(self.left[rank]), int(self.right[rank]), int(self.merged[rank])
            at = np.concatenate(places.pop(rank))
            nxt = after[at]
            keep = (tokens[at] == left) & (tokens[nxt] == right)  # else another merge took one of the two
            at, nxt = at[keep], nxt[keep]
            if left == right and len(at):
                at = _from_the_left(np.unique(at), after)
                nxt = after[at]
            tokens[at] = merged
            tokens[nxt] = TAKEN
            end = after[nxt]
            after[at] = end
            before[end] = at
            prev = before[at]
            enter(self._rank(np.concatenate([tokens[prev], tokens[at]]), np.concatenate([tokens[at], tokens[end]])),
                  np.concatenate([prev, at]))
        left_over = np.flatnonzero(tokens < GAP)
        return tokens[left_over], left_over

    def _learn(self, stretches: set[str | tuple[str]]) -> None:
        """Remember the tokens of new stretches; all their words are merged together."""
        raw, gaps, ends = bytearray(b"\0"), array("i", [0]), array("i")
        for stretch in stretches:
            whole = stretch[0] if isinstance(stretch, tuple) else " " + stretch
            # Plain letters are one word, with or without a space before them.
            plain = whole.isascii() and whole[1:].isalpha() and (whole[0] == " " or whole[0].isalpha())
            for word in [whole] if plain else [] if whole in self.added else WORDS.findall(whole):
                raw += word.encode()
                gaps.append(len(raw))
                raw += b"\0"
            ends.append(len(raw))
        tokens, begins = self._merge(bytes(raw), np.array(gaps))
        data, first = tokens.tobytes(), 0
        for stretch, last in zip(stretches, (np.searchsorted(begins, np.array(ends)) * tokens.itemsize).tolist()):
            self._known[stretch] = data[first:last]
            first = last
        self._known.update(((text,), np.int32(i).tobytes()) for text, i in self.added.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new: set[str | tuple[str]] = set()
        for text in texts:
            new.update(set(self._stretches(text)).difference(known))
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join([known[s] for s in self._stretches(text)]), np.int32) for text in texts]

    def _stretches(self, text: str) -> list[str | tuple[str]]:
        """Cut a text where a word always ends: few distinct stretches cover most text.

        A plain string stands for itself after a space, a tuple for exactly its string.
        """
        if any(token in text for token in self.added):
            parts = re.split("(" + "|".join(map(re.escape, self.added)) + ")", text)
            return [s for part in parts for s in ([(part,)] if part in self.added else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str | tuple[str]]:
        if not text:
            return []
        if _WIDE_GAP.search(text):
            return [(word,) for word in WORDS.findall(text)]
        parts: list = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _map_texts(docs: DataFrame, path: str, key: str, text: str, schema: str, build) -> DataFrame:
    """Rows made from the key and the ids of each text; the tokenizer goes to the tasks once."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(Tokenizer(path))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for batch in batches:
            for piece in pieces(batch.column(1), TEXT_AT_ONCE):
                part = batch.slice(piece.first, piece.last - piece.first)
                ids = tokenizer.encode([t or "" for t in part.column(1).to_pylist()])
                columns = build(tokenizer, ids)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.values()], [key, *columns])

    own = docs.select(key, text)
    return own.mapInArrow(run, f"`{key}` {own.schema[key].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the token ids (``ids``) of every text."""
    return _map_texts(docs, path, key, text, "ids array<int>", lambda _, ids: {
        "ids": pa.array([i.tolist() for i in ids], pa.list_(pa.int32()))})


def decode(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The key and the text that the token ids stand for; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(Tokenizer(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(i or [], np.int32)) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    own = encoded.select(key, ids)
    return own.mapInArrow(run, f"`{key}` {own.schema[key].dataType.simpleString()}, text string")


def round_trip(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text; return the token count and digests of both results.

    ``ids_sha256`` is the digest of the comma-joined ids, ``decoded_sha256``
    that of the decoded text. With ``keep_ids`` the token ids come along (``ids``).
    """
    def build(tokenizer: Tokenizer, ids: list[np.ndarray]) -> dict[str, pa.Array]:
        names = tokenizer.__dict__.setdefault("_names", {i: str(i) for i in tokenizer.pieces})
        kept = {"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}
        return kept | {
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(",".join([names[k] for k in i.tolist()]).encode()).hexdigest()
                                    for i in ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids],
                                       pa.string())}

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_texts(docs, path, key, text, "ids array<int>, " + schema if keep_ids else schema, build)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and round-trip digests of all documents, with the tokenizer in ``$TOKENIZER_DIR``."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path())
