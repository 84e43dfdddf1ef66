"""Exact deduplication by content-defined chunk recipes.

A text is cut into chunks where its own bytes say so, so equal stretches give
equal chunks wherever they stand.  Distinct chunks get verified identifiers: a
128-bit hash, with a serial number where different chunks share a hash.  A text
is then its recipe, the ordered list of its chunks' identifiers, and two texts
are equal exactly if their recipes are.  Long texts cross the network at most
once, as chunks that each task has already reduced to distinct ones; grouping
and joining move recipes, 16 bytes for about a kilobyte of text.

Texts are equal when they are identical after lower-casing A-Z only; null counts
as empty.  Of equal texts the row with the largest id stays, and one of them if
rows are repeated; a null id is the smallest.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.work import join_hot, only_rows, prepare, row_key, written
from plantilla.sources.tables import read_table

SHORTEST, LONGEST = 256, 16384
#: A cut falls after one in this many positions, on average.
SPREAD = 1024
#: More clashes of 128-bit hashes than this mean that the hash is broken.
MOST_CLASHES = 10_000


def normalised(text: str | None) -> bytes:
    return (text or "").encode().lower()


def chunks(data: bytes) -> list[bytes]:
    """Cut ``data`` after windows of 8 bytes whose hash is small."""
    if len(data) <= SHORTEST:
        return [data]
    windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    cuts = (np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) < np.uint64(2**64 // SPREAD)) + 8).tolist()
    out, start = [], 0
    while start < len(data):
        at = bisect_left(cuts, start + SHORTEST)
        end = min(cuts[at] if at < len(cuts) else len(data), start + LONGEST, len(data))
        out.append(data[start:end])
        start = end
    return out


def chunk_hash(chunk: bytes, size: int = 16) -> bytes:
    return xxhash.xxh3_128_digest(chunk)[:size]


def chunk_table(docs: DataFrame, text: str = "text", hash_bytes: int = 16) -> DataFrame:
    """The distinct chunks of all texts: ``hash, chunk``."""

    @F.pandas_udf("array<struct<hash: binary, chunk: binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"hash": chunk_hash(c, hash_bytes), "chunk": c} for c in set(chunks(normalised(t)))])

    return docs.select(F.inline(cut(F.coalesce(text, F.lit(""))))).distinct()


def verify_hashes(docs: DataFrame, text: str = "text", hash_bytes: int = 16) -> dict[bytes, int]:
    """Compare the chunks behind each hash.  Returns a serial number for every
    chunk that shares its hash with a different one: none, as a rule."""
    table = chunk_table(docs, text, hash_bytes)
    shared = table.groupBy("hash").count().filter("count > 1").limit(MOST_CLASHES + 1).collect()
    if len(shared) > MOST_CLASHES:
        raise ValueError(f"more than {MOST_CLASHES} hashes stand for several chunks")
    if not shared:
        return {}
    rows = table.filter(F.col("hash").isin([r["hash"] for r in shared])).orderBy("hash", "chunk").collect()
    return {bytes(r["chunk"]): serial for serial, r in enumerate(rows, 1)}


def text_recipes(docs: DataFrame, text: str = "text", hash_bytes: int = 16) -> DataFrame:
    """Add ``text_sha256`` and ``recipe``, the identifiers of a text's chunks in order."""
    prepare(docs.sparkSession)
    serials = docs.sparkSession.sparkContext.broadcast(verify_hashes(docs, text, hash_bytes))

    @F.pandas_udf("struct<text_sha256: string, recipe: binary>")
    def recipes(texts: pd.Series) -> pd.DataFrame:
        serial = serials.value
        rows = []
        for data in map(normalised, texts):
            own = chunks(data)
            ids = b"".join(chunk_hash(c, hash_bytes) + serial.get(c, 0).to_bytes(4, "little") for c in own) if serial else b"".join(map(chunk_hash, own))
            rows.append((hashlib.sha256(data).hexdigest(), ids))
        return pd.DataFrame(rows, columns=["text_sha256", "recipe"])

    return docs.withColumn("_r", recipes(F.coalesce(text, F.lit("")))).select(*docs.columns, "_r.*")


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_bytes: int = 16) -> DataFrame:
    """One row per row of ``docs``: its id and hash (``id``, ``_row``), the id of
    the row that stays, the number of equal texts, and whether it is the one."""
    slim = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), row_key(docs).alias("_row"))
    rows = written(
        text_recipes(slim, hash_bytes=hash_bytes).drop("text").withColumn("_serial", F.monotonically_increasing_id()), "recipes"
    )
    groups = rows.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "_serial")).alias("_stays")
    )
    return join_hot(rows, groups, "recipe").select(
        "id",
        F.col("_stays.id").alias("keep_id"),
        "group_size",
        (F.col("_serial") == F.col("_stays._serial")).alias("kept"),
        "text_sha256",
        "_row",
    )


def distinct_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts."""
    return only_rows(docs, equal_texts(docs, key, text).filter("kept"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return equal_texts(docs).withColumnRenamed("id", "doc_id").drop("_row")
