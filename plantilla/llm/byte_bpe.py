"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the tokenizer's split pattern, and every distinct piece is
merged once.  Pieces of similar length stand in padded matrices of token ids: in
each round every row merges its leftmost pair of least rank, found by a hashed
pair lookup, the row closes up by one place, and rows without a mergeable pair
leave the matrix.  Tokens travel as packed little-endian unsigned 32-bit ids
(``numpy.frombuffer(ids, "<u4")``).

Null and empty texts give no tokens.  No text is cut or dropped, whatever its
length.  Other columns are untouched; a column with the name of the output is
replaced.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.runs import PieceRuns, encode_texts, gather
from plantilla.llm.work import per_worker, prepare
from plantilla.sources.tables import read_table

#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the split pattern's \s means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches between which the split pattern always cuts: a word with the one
#: white-space character before it, or the rest of a longer white-space run.
STRETCH = re.compile(rf"[{SPACE}]+(?![^{SPACE}])|[{SPACE}]?[^{SPACE}]+")

NONE = np.int32(2**31 - 1)
#: Pieces above this length are merged one by one, others in matrices of about ``CELLS`` ids.
LONG, CELLS = 256, 200_000


def read_ranks(data: bytes) -> list[bytes]:
    """Token bytes by id, from a rank file's lines of base64 token and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class BytePairs:
    """The merge rules of a rank file: two neighbours merge when their joined
    bytes are a token, the token of least rank first."""

    def __init__(self, tokens: list[bytes]):
        self.ids = {token: i for i, token in enumerate(tokens) if token}
        self.size = len(tokens)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        pairs = {
            self.ids[t[:i]] * self.size + self.ids[t[i:]]: merged
            for t, merged in self.ids.items()
            for i in range(1, len(t))
            if t[:i] in self.ids and t[i:] in self.ids
        }
        self._hash_pairs(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _hash_pairs(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Open addressing: a pair sits at its hash or in one of the next slots."""
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.merged, self.probes = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE), 0
        while len(keys):
            slot = (self._slot(keys) + self.probes) & self.mask
            free = self.keys[slot] < 0
            first = np.zeros(len(keys), bool)
            first[np.unique(np.where(free, slot, -1), return_index=True)[1]] = True
            placed = free & first
            self.keys[slot[placed]], self.merged[slot[placed]] = keys[placed], merged[placed]
            keys, merged, self.probes = keys[~placed], merged[~placed], self.probes + 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, which is its rank; ``NONE`` if no token."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        slot, found = self._slot(keys), np.full(keys.shape, NONE)
        for probe in range(self.probes):
            at = (slot + probe) & self.mask
            found = np.where(self.keys[at] == keys, self.merged[at], found)
        return found

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece.  A piece that is itself a token is that token."""
        out: list = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            known = self.ids.get(piece)
            if known is not None:
                out[i] = np.array([known], np.int32)
            elif len(piece) > LONG:
                out[i] = self._merge_long(self.of_byte[np.frombuffer(piece, np.uint8)])
            else:
                by_width.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, members in by_width.items():
            rows = max(1, CELLS // width)
            for k in range(0, len(members), rows):
                part = members[k : k + rows]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        sizes = np.array([len(p) for p in pieces])
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.of_byte[raw], np.int32(-1))
        ranks = np.full(ids.shape, NONE)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        open_rows, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(open_rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(at)), at]
            ended = best == NONE
            if ended.any():
                for row, own in zip(open_rows[ended].tolist(), ids[ended]):
                    done[row] = own[own >= 0]
                go = ~ended
                open_rows, ids, ranks, at, best = open_rows[go], ids[go], ranks[go], at[go], best[go]
                if not len(open_rows):
                    break
            row = np.arange(len(at))
            ids[row, at] = best
            # close the gap that the merged neighbour leaves
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, -1], ranks[:, -1] = -1, NONE
            after = np.minimum(at + 1, width - 1)
            ranks[row, at] = np.where(at + 1 < width, self.rank(best, ids[row, after]), NONE)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.rank(ids[before, at[before] - 1], best[before])
        return done

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long row.  A round makes all merges of the least rank that would
        follow one another anyway, up to one that opens a pair of lower rank."""
        ranks = self.rank(ids[:-1], ids[1:])
        while len(ranks) and (least := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == least)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            joined = np.diff(at, prepend=-3) == 2
            left = np.where(joined, least, ids[at - 1])
            left[at == 0] = -1
            right = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            new = np.full(at.shape, least)
            lower = np.flatnonzero(np.minimum(self.rank(left, new), self.rank(new, right)) < least)
            if len(lower):
                at = at[: lower[0] + 1]
            ids[at] = least
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids = ids[keep]
            ranks = self.rank(ids[:-1], ids[1:])
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


class TextEncoder:
    """Encodes whole texts with one rank file."""

    def __init__(self, data: bytes, split: str = SPLIT):
        self.pairs = BytePairs(read_ranks(data))
        self.split = regex.compile(split)
        self.pieces = PieceRuns(self._merge_new)
        self.stretches = PieceRuns(self._split_new)

    def _merge_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs = self.pairs.merge([p.encode() for p in pieces])
        return np.concatenate(runs), np.array([len(r) for r in runs])

    def _split_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split.findall(s) for s in stretches]
        ids, sizes = self.pieces.encode([p for own in parts for p in own])
        ends = np.cumsum([len(own) for own in parts])
        upto = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return ids, np.diff(upto, prepend=0)

    def encode(self, texts):
        return encode_texts(texts, STRETCH.findall, self.stretches)


def _encoder(shared) -> TextEncoder:
    return per_worker(("byte-bpe", hash(shared.value)), lambda: TextEncoder(shared.value))


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _share(spark: SparkSession, ranks: str):
    with open(ranks, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(df: DataFrame, text: str | Column, ranks: str, out: str = "ids") -> DataFrame:
    """Add ``out``: the packed token ids of ``text``.  ``ranks`` is a rank file
    on the submitting machine; a vocabulary of about a megabyte goes to workers."""
    prepare(df.sparkSession)
    shared = _share(df.sparkSession, ranks)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([ids.astype("<u4").tobytes() for ids in _encoder(shared).encode(texts)], dtype=object)

    return df.withColumn(out, encoded(text))


def decode_column(df: DataFrame, ids: str | Column, ranks: str, out: str = "decoded") -> DataFrame:
    """Add ``out``: the UTF-8 bytes that the packed token ids stand for (null: none)."""
    prepare(df.sparkSession)
    shared = _share(df.sparkSession, ranks)

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        pairs = _encoder(shared).pairs
        return pd.Series([pairs.decode(np.frombuffer(p or b"", "<u4")) for p in packed], dtype=object)

    return df.withColumn(out, decoded(ids))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count
    with digests of the ids and of the decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_column(encode_column(docs, "text", rank_file()), "ids", rank_file())
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
