"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary.

The whole words of the vocabulary are encoded once and compiled into a memory-mapped
automaton (see ``lexicon``), the same for every table. Every other word is merged exactly, by the
ranks of the vocabulary, so the ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import atexit
import json
import math
import os
import shutil
import struct
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.lexicon import Lexicon, compile_lexicon
from scorecraft.llm.staging import small_batches

#: Letters and digits that Unicode got after version 16. The published split takes them for other signs.
NEWER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = "".join("-".join(chr(int(code, 16)) for code in codes.split("-")) for codes in NEWER.split())
#: The published split of texts into words for byte-level vocabularies.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}--[NEWER]]+| ?[\p{N}--[NEWER]]+| ?[^\s[[\p{L}\p{N}]--[NEWER]]]+|\s+(?!\S)|\s+".replace("NEWER", _NEWER), regex.V1)
#: Words that a worker remembers at once.
REMEMBERED = 1 << 18


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a byte-level BPE file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Byte-level files write each byte as a printable character: itself if printable, else one from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ids = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.merges = {}
        for rank, pair in enumerate(stored["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a], ids[b]] = rank, ids[a + b]

    def merged(self, word: bytes) -> bytes:
        """Token ids of one word: the pair of lowest rank merges first, the leftmost of equals."""
        tokens = [self.byte_ids[b] for b in word]
        if len(tokens) > 64:
            return self._merged_long(tokens)
        find, none = self.merges.get, (math.inf, -1)
        pairs = [find(pair, none) for pair in zip(tokens, tokens[1:])]
        while pairs and (least := min(pairs)) is not none:
            i = pairs.index(least)
            tokens[i:i + 2] = least[1:]
            del pairs[i]
            for j in (i - 1, i):
                if 0 <= j < len(pairs):
                    pairs[j] = find((tokens[j], tokens[j + 1]), none)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _merged_long(self, tokens: list[int]) -> bytes:
        """The same for words of any length, with the pairs in a heap."""
        n, merges = len(tokens), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(merges[pair][0], i, merges[pair][1], *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapify(heap)
        while heap:
            _, i, new, a, b = heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = new, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := (tokens[left], tokens[right])) in merges:
                    rank, joined = merges[pair]
                    heappush(heap, (rank, left, joined, *pair))
        kept = [t for t in tokens if t >= 0]
        return struct.pack(f"<{len(kept)}I", *kept)


def whole_words(vocabulary: Vocabulary, most: int) -> list[str]:
    """The first ``most`` tokens of the vocabulary that are words by themselves. Earlier tokens are more common."""
    texts = (vocabulary.token_bytes[i].decode("utf-8", "ignore") for i in sorted(vocabulary.token_bytes))
    return list(islice(dict.fromkeys(text for text in texts if SPLIT.findall(text) == [text]), most))


def _sent(spark: SparkSession, vocabulary: Vocabulary, words: list[str]) -> str:
    """Compile the lexicon and let Spark bring the file to every executor. Returns its name."""
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}"
    encoded = {word.encode(): vocabulary.merged(word.encode()) for word in words}
    compile_lexicon(encoded, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


class _Words(dict):
    """Packed ids by word; asks the lexicon, then merges."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.merged, self.find = vocabulary.merged, lexicon.find

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = self.find(raw)
        if ids is None:
            ids = self.merged(raw)
        if len(self) < REMEMBERED and len(raw) <= 64:
            self[word] = ids
        return ids


class _Pieces(dict):
    """Packed ids of " piece" for the pieces that single spaces separate; None next to other white space.

    A single space between two other signs always starts a word. So a text may be cut there,
    and most pieces are one word, perhaps with a sign behind it.
    """

    def __init__(self, words: _Words):
        self.words = words

    def __missing__(self, piece: str) -> bytes | None:
        word, end = (piece[:-1], piece[-1]) if piece[-1:] in {*".,;:!?"} else (piece, "")
        if not piece or piece[0].isspace() or piece[-1].isspace():
            ids = None
        elif word.isalpha() and max(word) < _NEWER[0]:
            ids = self.words[" " + word] + (self.words[end] if end else b"")
        else:
            ids = self.of(" " + piece)
        if len(self) < REMEMBERED and len(piece) <= 64:
            self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))

    def of_text(self, text: str) -> bytes:
        first, *others = text.split(" ")
        ids = [self[piece] for piece in others]
        if None in ids or first[-1:].isspace():
            return self.of(text)
        return self.of(first) + b"".join(ids)


@lru_cache(1)
def _pieces(vocabulary: Vocabulary, lexicon: str) -> _Pieces:
    """What a worker remembers from one task to the next."""
    return _Pieces(_Words(vocabulary, Lexicon(SparkFiles.get(lexicon))))


def encode(docs: DataFrame, tokenizer: str, lexicon_words: int = 50_000) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, ids (unsigned 32-bit, little-endian, packed).

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON, read where this is
    called. Strings of special tokens in a text become their ids; nothing is added, cut or
    padded. Null and empty texts have no tokens. Repeated rows and ids are encoded each
    for itself; other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    vocabulary = Vocabulary(tokenizer)
    name = _sent(spark, vocabulary, whole_words(vocabulary, lexicon_words))
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoded = _pieces(vocabulary, name).of_text
        special = {s: struct.pack("<I", i) for s, i in vocabulary.special.items()}
        parts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        for batch in batches:
            packed = []
            for text in batch.column("text").to_pylist():
                pieces = parts.split(text or "") if parts else [text or ""]
                packed.append(b"".join([special[p] if p in special else encoded(p) for p in pieces]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with its texts: doc_id, n_tokens, ids, text. Null ids give an empty text."""
    small_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer).token_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "ids")), pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
