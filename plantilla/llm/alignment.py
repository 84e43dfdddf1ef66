"""Links between the tokens that two tokenizers cut from the same text.

Both token lists give cumulative byte ends.  A dictionary from end to index is
built for each, and the ends that both hold cut the text into groups: in order,
they slice both id lists.  Within a group every token of one list is linked with
every token of the other.  An id pair is the stronger, the more documents of the
corpus hold it linked.

The first tokenizer is a byte-level BPE that reads the text with a space before it,
the second a SentencePiece model that adds that space itself.  Null and empty texts,
and texts that either tokenizer changes, have no tokens: all their numbers are zero
and their digest is empty.  Texts are read whole; repeated rows stay.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantilla.llm.byte_bpe import STRETCH
from plantilla.llm.runs import PieceRuns, encode_texts, gather, totals
from plantilla.llm.token_codes import tokenizer_file
from plantilla.llm.work import per_worker, prepare, written
from plantilla.sources.tables import read_table

#: Id pairs whose counts a task looks up at once.
PAIRS = 2_000_000
#: A group with more links than this is counted by distinct ids.
WIDE = 4096

ALIGNED = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, the characters from 256 for the other bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """The bytes of a tokenizer's ids."""

    def __init__(self, tokens: list[bytes]):
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def text(self, ids: np.ndarray) -> bytes:
        return gather(self.flat, self.starts[ids], self.sizes[ids]).tobytes()


class Pair:
    """The two tokenizers, with the bytes of every id."""

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_buffer(first)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters = byte_of_character()
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.first = Side([bytes(letters[c] for c in name or "") for name in names])
        self.size = self.pieces.get_piece_size()
        name = self.pieces.id_to_piece
        self.second = Side([bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.size)])
        self.runs = PieceRuns(self._encode_new, limit=1_000_000)

    def _encode_new(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        own = [e.ids for e in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        return np.fromiter(chain.from_iterable(own), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both id lists of each text; empty ones if the text is empty or was changed."""
        first = encode_texts([" " + t for t in texts], STRETCH.findall, self.runs)
        none = np.zeros(0, np.int64)
        for text, a, b in zip(texts, first, self.pieces.encode(texts, num_threads=1)):
            a, b, whole = a.astype(np.int64), np.array(b, np.int64), (" " + text).encode()
            same = text and self.first.text(a) == whole == self.second.text(b)
            yield (a, b) if same else (none, none)


def common_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For token sizes of the same text: how many tokens of either list lie before the
    end of each group."""
    index_a, index_b = (dict(zip(np.cumsum(sizes).tolist(), range(1, len(sizes) + 1))) for sizes in (first, second))
    common = sorted(index_a.keys() & index_b.keys())
    find = lambda index: np.fromiter(map(index.__getitem__, common), np.int64, len(common))
    return find(index_a), find(index_b)


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs linked within groups, as ``a * size + b``, and how often."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    wide = sizes_a * sizes_b > WIDE
    codes, times = [], []
    for end_a, n_a, end_b, n_b in zip(cuts_a[wide], sizes_a[wide], cuts_b[wide], sizes_b[wide]):
        own_a, count_a = np.unique(a[end_a - n_a : end_a], return_counts=True)
        own_b, count_b = np.unique(b[end_b - n_b : end_b], return_counts=True)
        codes.append((own_a[:, None] * size + own_b).ravel())
        times.append((count_a[:, None] * count_b).ravel())
    # all other links at once: each token of the first list with its group's tokens of the second
    group = np.repeat(np.arange(len(cuts_a)), sizes_a)
    token = np.flatnonzero(~wide[group])
    group = group[token]
    partners = sizes_b[group]
    ends = np.cumsum(partners)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(cuts_b[group] - ends, partners)
    codes.append(np.repeat(a[token], partners) * size + b[at])
    times.append(np.ones(len(at), np.int64))
    codes, place = np.unique(np.concatenate(codes), return_inverse=True)
    sums = np.zeros(len(codes), np.int64)
    np.add.at(sums, place, np.concatenate(times))
    return codes, sums


def groups_text(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
    """The groups in order, as in ``1,2|7;3|8,9``."""
    a, b, out, i, j = list(map(str, a.tolist())), list(map(str, b.tolist())), [], 0, 0
    for m, n in zip(cuts_a.tolist(), cuts_b.tolist()):
        out.append(f"{a[i]}|{b[j]}" if m - i == 1 == n - j else ",".join(a[i:m]) + "|" + ",".join(b[j:n]))
        i, j = m, n
    return ";".join(out)


def align(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the size of its alignment, a digest of its groups, and its
    linked id pairs (``ALIGNED``).  ``first`` and ``second`` are tokenizer files on the
    submitting machine."""
    spark = docs.sparkSession
    prepare(spark)
    files = [open(path, "rb").read() for path in (first, second)]
    shared = spark.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = per_worker(("alignment", *map(hash, shared.value)), lambda: Pair(*shared.value))
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for row, own, (a, b) in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), pair.encode(texts)):
                if not len(a):
                    rows.append((row, own, 0, 0, 0, 0, "", [], []))
                    continue
                cuts_a, cuts_b = common_cuts(pair.first.sizes[a], pair.second.sizes[b])
                codes, times = linked_pairs(a, b, cuts_a, cuts_b, pair.size)
                digest = hashlib.sha256(groups_text(a, b, cuts_a, cuts_b).encode()).hexdigest()
                rows.append((row, own, len(a), len(b), len(cuts_a), int(times.sum()), digest, codes, times))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    names = [field.split()[0] for field in ALIGNED.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int64())] * 2
    return docs.select(F.monotonically_increasing_id(), F.col(key).cast("long"), text).mapInArrow(run, ALIGNED)


def pair_strength(aligned: DataFrame, size: int) -> DataFrame:
    """``pair, held, best``: in how many rows an id pair is linked, and whether no other
    pair of the same first id is linked in more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held")), "pair-counts")
    first = F.floor(F.col("pair") / size).alias("first")
    most = counts.groupBy(first).agg(F.max("held").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))


def _strengths(shared):
    """Sums over a row's links, for those of its pairs that ``shared`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held, best = shared.value
        for batch in batches:
            own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            times = np.where(pairs[at] == own, times, 0)
            per_row = batch.column("pairs").value_lengths().to_numpy()
            sums = [pa.array(totals(times * values[at], per_row)) for values in (best, held)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], ["row", "n_best", "count_sum"])

    return run


def with_strengths(aligned: DataFrame, size: int, at_once: int = PAIRS) -> DataFrame:
    """Add ``n_best``, the links that are among their first id's strongest, and
    ``count_sum``, the summed strength of all links.  Counts go to the tasks in
    slices of about ``at_once`` pairs, one after another."""
    spark = aligned.sparkSession
    strength = written(pair_strength(aligned, size), "pair-strength")
    slices = max(1, -(-strength.count() // at_once))
    sums = None
    for i in range(slices):
        own = strength.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toPandas().sort_values("pair")
        if len(own):
            values = tuple(own[c].to_numpy().astype(np.int64) for c in ("pair", "held", "best"))
            part = aligned.select("row", "pairs", "times").mapInArrow(_strengths(spark.sparkContext.broadcast(values)), "row long, n_best long, count_sum long")
            sums = part if sums is None else sums.union(part)
    if sums is None:
        return aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row")


def vocabulary_size(second: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=second).get_piece_size()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    first, second = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
    aligned = written(align(read_table(spark, folder, "documents"), first, second), "aligned")
    found = with_strengths(aligned, vocabulary_size(second))
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
