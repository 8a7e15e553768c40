"""Byte-pair encoding of texts to token ids and back, by a ranked list of merges.

A word is held as an array of part boundaries beside an array of the ranks of
its adjacent part pairs. The lowest rank is merged by deleting one boundary and
refreshing the two ranks beside it, until no pair has a rank. Very long words
take the same merges from a heap instead of scanning.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.corpus import corpus_table

NO_RANK = 1 << 60
#: Words of more bytes than this are merged with a heap.
LONG_WORD = 256
#: Distinct words whose ids a Python worker keeps.
CACHED_WORDS = 400_000
#: Characters that str.split() takes for white space and Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(text: str) -> list[str]:
    """The parts of a text between white space."""
    return [w for w in WHITE_SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder(dict):
    """Token ids of each white-space-separated word by a vocabulary file, computed on first use and kept as raw 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merges = [self.ids[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.hint = os.path.commonprefix([*self.special])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.alphabet = byte_alphabet()
        self.earlier: dict[str, bytes] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])

    def __missing__(self, word: str) -> bytes:
        if (ids := self.earlier.get(word)) is None:
            parts = self.marks.split(word) if self.hint in word else [word]
            ids = array("i", chain.from_iterable(map(self.part_ids, parts))).tobytes()
        self[word] = ids
        return ids

    def part_ids(self, part: str) -> list[int]:
        if part in self.special:
            return [self.special[part]]
        if not part.isascii():
            # Each letter is lower-cased by itself, so a final sigma has no form of its own.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        found: list[int] = []
        for piece in self.pattern.findall(part.lower()):
            if (ids := self.pieces.get(piece)) is None:
                self.pieces[piece] = ids = self.merged(piece)
            found += ids
        return found

    def merged(self, piece: str) -> tuple[int, ...]:
        symbols = [self.alphabet[b] for b in piece.encode()]
        symbols[-1] += self.end
        parts = [self.ids[s] for s in symbols]
        return tuple(self.heap_merge(parts) if len(parts) > LONG_WORD else self.scan_merge(parts))

    def scan_merge(self, parts: list[int]) -> list[int]:
        """Merge a short word: the parts between its boundaries, and beside them the rank of each adjacent pair."""
        rank, token = self.ranks.get, self.merges
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NO_RANK:
            i = ranks.index(low)
            parts[i] = token[low]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
        return parts

    def heap_merge(self, parts: list[int]) -> list[int]:
        """The merges of ``scan_merge``, lowest rank and then leftmost first, in n log n steps for a long word."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < end and (rank := self.ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(end):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = self.merges[rank], -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text (null: none)."""
        if len(self) > CACHED_WORDS:  # words of the last round stay at hand, so frequent ones are not merged again
            self.earlier = dict(self)
            self.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, split_words(text or ""))), np.int32)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Each list's tokens joined by spaces, as the vocabulary's decoder joins them (null: empty text)."""
        lengths = np.asarray(lists.value_lengths().fill_null(0))
        ends = pa.array(np.cumsum([0, *lengths], dtype=np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.tokens.take(lists.flatten())), " ")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """Arrow lists of 32-bit ids."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode(text: str | Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return id_lists([encoder(tokenizer).encode(t) for t in texts.to_pylist()])

    return ids(text)


def decode(ids: str | Column, tokenizer: str) -> Column:
    """The text of a column of token ids, special tokens included; null gives an empty text, an id outside the vocabulary an error."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return encoder(tokenizer).decode(lists)

    return text(ids)


def encoding_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and SHA-256 digests prove what came out.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces) and decoded_sha256.
    Null and empty texts have no tokens and the digest of an empty text.
    """
    path = tokenizer or default_tokenizer()
    documents = corpus_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", encode("text", path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids", path).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
