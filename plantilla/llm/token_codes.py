"""Token ids in files that give any token without decoding its neighbours.

An id is split into chunks of eight bits.  The first level holds every id's
lowest chunk, the next level the following chunk of those ids that have one, and
so on.  A bitmap beside each level says which ids continue, and a directory of
running bit counts gives an id's place in the next level in one step.

The corpus is range-sorted by document id and encoded in that order.  Its tokens
are written as segments, uncompressed binary values of a Parquet table, so any
store that Spark can reach will do, and a reader fetches just the segments it
needs.

Null and empty texts hold the end token only.  Rows without an id come first;
rows that repeat an id stand side by side.  An empty table gives no segments.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantilla.llm.runs import PieceRuns, encode_texts
from plantilla.llm.work import per_worker, prepare, written
from plantilla.session import run_dir
from plantilla.sources.tables import read_table

#: Bits of the continuation bitmap per entry of its rank directory.
STRIDE = 512
SEGMENT_TOKENS = 1 << 19


def pack(ids: np.ndarray) -> bytes:
    """A segment: the number of levels, then for each level its length, chunks,
    continuation bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> 8
        goes_on = more > 0
        bits = np.packbits(goes_on, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.uint32)])[:: STRIDE // 8]
        levels.append(struct.pack("<I", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes() + before.astype("<u4").tobytes())
        if not goes_on.any():
            return struct.pack("<I", len(levels)) + b"".join(levels)
        rest = more[goes_on]


class Segment:
    """Reads a packed segment: ``segment[i]`` is one id, ``segment.all()`` are all."""

    def __init__(self, data: bytes):
        (count,), at = struct.unpack_from("<I", data), 4
        self.levels = []
        for _ in range(count):
            (size,) = struct.unpack_from("<I", data, at)
            width = -(-size // 8)
            chunks = np.frombuffer(data, np.uint8, size, at + 4)
            bits = np.frombuffer(data, np.uint8, width, at + 4 + size)
            before = np.frombuffer(data, "<u4", width // (STRIDE // 8) + 1, at + 4 + size + width)
            self.levels.append((chunks, bits, before))
            at += 4 + size + width + before.nbytes

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, bits, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // STRIDE
            whole = int(np.bitwise_count(bits[block * STRIDE // 8 : i >> 3]).sum())
            i = int(before[block]) + whole + (int(bits[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        out = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            value = chunks.astype(np.uint32)
            value[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= out << 8
            out = value
        return out


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space, so
    each distinct word goes through it once.

    Words are handed over many at a time, as one text with ``MARK`` between them,
    and the ids are cut at the mark's own id."""

    MARK = "|"

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.runs = PieceRuns(self._encode_new, limit=800_000)
        mark = self._ids([self.MARK])[0]
        self.mark = mark[0] if len(mark) == 1 else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, words: list[str], together: int = 200) -> tuple[np.ndarray, np.ndarray]:
        if self.mark is None:
            return self._concatenated(self._ids(words))
        apart = [i for i, word in enumerate(words) if self.MARK in word]
        alone = set(apart)
        # a word that holds the mark goes through by itself; its place stays empty
        joined = ["" if i in alone else word for i, word in enumerate(words)] if alone else words
        texts = [f" {self.MARK} ".join(joined[k : k + together]) + f" {self.MARK}" for k in range(0, len(words), together)]
        ids = np.concatenate([np.array(run, np.uint32) for run in self._ids(texts)])
        at = np.flatnonzero(ids == self.mark)
        sizes = np.diff(at, prepend=-1) - 1
        ids = np.delete(ids, at)
        if not alone:
            return ids, sizes
        runs = np.split(ids, np.cumsum(sizes)[:-1])
        for i, run in zip(apart, self._ids([words[i] for i in apart])):
            runs[i] = run
        return self._concatenated(runs)

    @staticmethod
    def _concatenated(runs: list) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([np.array(run, np.uint32) for run in runs]), np.array([len(run) for run in runs])

    def encode(self, texts) -> Iterator[np.ndarray]:
        return encode_texts(texts, lambda t: t.replace("\n", " ").split(" "), self.runs)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text``, add the token ``end`` to each document, and write all ids to
    ``path`` in ascending order of ``key``.

    Rows are ``part, segment`` (their order), ``keys`` and ``sizes`` (documents and
    their token counts), ``n_tokens`` and ``codes`` (the packed ids).  A document
    never spans two segments.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("token-codes", hash(shared.value)), lambda: WordEncoder(shared.value))
        part, segment = TaskContext.get().partitionId(), 0
        keys, runs, held = [], [], 0

        def flush() -> pa.RecordBatch:
            sizes = [len(r) for r in runs]
            row = {"part": part, "segment": segment, "keys": keys, "sizes": sizes, "n_tokens": held, "codes": pack(np.concatenate(runs))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(own)
                runs.append(np.append(ids, np.uint32(end)))
                held += len(runs[-1])
                if held >= SEGMENT_TOKENS:
                    yield flush()
                    segment, keys, runs, held = segment + 1, [], [], 0
        if runs:
            yield flush()

    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("codes", pa.binary())]
    )
    ordered = docs.select(F.col(key).cast("long").alias("key"), text).repartitionByRange("key").sortWithinPartitions("key")
    segments = ordered.mapInArrow(encode, "part int, segment int, keys array<long>, sizes array<long>, n_tokens long, codes binary")
    segments.write.option("compression", "none").parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part, segment, start``: the number of tokens before each segment."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before("own", Window.orderBy("part")).alias("_start"))  # one row per partition
    inner = segments.select("part", "segment", before("n_tokens", Window.partitionBy("part").orderBy("segment")).alias("_before"))
    return inner.join(parts, "part").select("part", "segment", (F.col("_start") + F.col("_before")).alias("start"))


def read_documents(segments: DataFrame) -> DataFrame:
    """``key, start, n_tokens, ids``: every document's place and packed 32-bit ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = Segment(row["codes"]).all().astype("<u4"), np.array(row["sizes"])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(sizes), pa.int32()),
                        pa.array([row["segment"]] * len(sizes), pa.int32()),
                        pa.array(row["keys"], pa.int64()),
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array([part.tobytes() for part in np.split(ids, ends[:-1])], pa.binary()),
                    ],
                    ["part", "segment", "key", "_before", "n_tokens", "ids"],
                )

    rows = segments.mapInArrow(unpack, "part int, segment int, key long, _before long, n_tokens long, ids binary")
    starts = written(segment_starts(segments), "segment-starts")  # its size tells Spark whether to broadcast it
    return rows.join(starts, ["part", "segment"]).select("key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def token_at(segments: DataFrame, position: int) -> int | None:
    """The id at one position of the whole corpus, from its segment alone."""
    found = segment_starts(segments).filter(F.col("start") <= position).orderBy(F.desc("start")).first()
    if found is None or position < 0:
        return None
    row = segments.filter((F.col("part") == found["part"]) & (F.col("segment") == found["segment"])).select("codes").first()
    segment = Segment(bytes(row["codes"]))
    return segment[position - found["start"]] if position - found["start"] < len(segment) else None


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and return each
    document's place in them with a checksum of its ids."""
    prepare(spark)
    path = run_dir(spark, "token-ids")
    write_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path, tokenizer_file())
    return read_documents(spark.read.parquet(path)).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
