"""SimHash near-duplicate groups, found with a Gray-order hierarchical index.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it set.  Distinct fingerprints are filed under upper nodes, each a mask and
the shared bits under it: with at most d differing bits, one of d + 1 parts of
the 64 bits must agree, so two linked fingerprints meet in some node.  A node
that holds too many is split in the same way over its remaining bits, so no task
gets an unbounded one.

Within a node the fingerprints are sorted by Gray rank, which puts those with few
differences side by side.  Neighbours are factored into groups, and groups into
larger groups, by the bits they share.  Pairs of groups are compared from the top;
the differences between shared bits only add up on the way down, so a pair with
too many is dropped whole.  Links are merged where they are found, and one link
per fingerprint leaves the task, never all pairs.

Words are runs of anything but ASCII white space, after lower-casing A-Z.  A text
with fewer words than a shingle is one shingle; one without words (null, empty)
has fingerprint zero and is linked like any other.  Null ids never name a group
that has another id; repeated rows are in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.components import components
from plantilla.llm.work import join_hot, only_rows, prepare, row_key, written
from plantilla.sources.tables import read_table

SEED = 42
#: Fingerprints that one node may hold before it is split.
NODE_LIMIT = 20_000
#: Members of an index group, at every level.
FAN = 16


def shingle_hashes(text: str, width: int) -> list[int]:
    words = text.encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    spans = zip((ends - sizes)[: len(words) - width + 1].tolist(), (ends - 1)[width - 1 :].tolist())
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]


def _majority(hashes: list[int]) -> int:
    """The bits set in over half of the hashes, as a signed number."""
    if not hashes:
        return 0
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, width: int) -> Column:
    @F.pandas_udf("long")
    def majority(texts: pd.Series) -> pd.Series:
        return pd.Series([_majority(shingle_hashes(t, width)) for t in texts], dtype="int64")

    return majority(F.coalesce(text, F.lit("")))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Merged:
    """Sets of linked members, each named by its smallest position."""

    def __init__(self, size: int):
        self.name = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.name[left], self.name[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.name, np.maximum(a, b), np.minimum(a, b))
            while (up := self.name[self.name]).tobytes() != self.name.tobytes():
                self.name = up


def linked_codes(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct code, sorted by Gray rank, the position of the first
    code it is linked with through codes at most ``distance`` bits apart."""
    levels = [(codes, codes)]  # bits set in all members, bits set in any
    while len(levels[-1][0]) > FAN:
        every, some = levels[-1]
        starts = np.arange(0, len(every), FAN)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
    merged = _Merged(len(codes))

    def descend(level: int, left: np.ndarray, right: np.ndarray) -> None:
        every, some = levels[level]
        fixed = ~((every ^ some)[left] | (every ^ some)[right])
        near = np.bitwise_count((every[left] ^ every[right]) & fixed) <= distance
        left, right = left[near], right[near]
        if level == 0:
            merged.link(left, right)
            return
        below = len(levels[level - 1][0])
        step = np.arange(FAN)
        for k in range(0, len(left), 8192):
            a = (left[k : k + 8192, None, None] * FAN + step[:, None] + 0 * step).ravel()
            b = (right[k : k + 8192, None, None] * FAN + step + 0 * step[:, None]).ravel()
            inside = (a <= b) & (b < below) if level > 1 else (a < b) & (b < below)
            descend(level - 1, a[inside], b[inside])

    top = len(levels[-1][0])
    left, right = np.triu_indices(top, 0 if len(levels) > 1 else 1)
    descend(len(levels) - 1, left, right)
    return merged.name


def _links_in_nodes(distance: int):
    """Links within nodes, over rows that arrive sorted by node."""

    def flush(rows: np.ndarray) -> np.ndarray:
        codes = rows["code"]
        edges = np.flatnonzero(np.r_[True, (rows["mask"][1:] != rows["mask"][:-1]) | (rows["shared"][1:] != rows["shared"][:-1]), True])
        out = []
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                own = codes[start:end].view(np.uint64)
                own = own[np.argsort(gray_rank(own))]
                first = linked_codes(own, distance)
                moved = np.flatnonzero(first != np.arange(len(own)))
                out.append(np.stack([own[moved], own[first[moved]]]).view(np.int64))
        return np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, [("mask", "i8"), ("shared", "i8"), ("code", "i8")])
        for batch in batches:
            new = np.zeros(batch.num_rows, held.dtype)
            for name in held.dtype.names:
                new[name] = batch.column(name).to_numpy()
            held = np.concatenate([held, new])
            if len(held):
                last = (held["mask"] == held["mask"][-1]) & (held["shared"] == held["shared"][-1])
                node, root = flush(held[~last])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])
                held = held[last]
        node, root = flush(held)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])

    return run


def split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` runs of the bits it lacks."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(codes: DataFrame, distance: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links that join all distinct ``code`` values at most ``distance`` bits apart."""
    masks, found = split_mask(0, distance + 1), None
    waiting = codes.select("code")
    while True:
        filed = waiting.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")) if len(waiting.columns) == 1 else waiting
        filed = written(filed.withColumn("shared", F.col("code").bitwiseAND(F.col("mask"))), "filed")
        full = written(filed.groupBy("mask", "shared").count().filter(F.col("count") > node_limit).drop("count"), "full-nodes")
        small = filed.join(full, ["mask", "shared"], "left_anti")
        links = (
            small.repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared")
            .mapInArrow(_links_in_nodes(distance), "node long, root long")
        )
        found = links if found is None else found.union(links)
        if full.isEmpty():
            return found
        deeper = {m: split_mask(m, distance + 1) for m in masks}
        masks = sorted({new for own in deeper.values() for new in own})
        entries = [F.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(n)) for n in own])) for m, own in deeper.items()]
        waiting = filed.join(full, ["mask", "shared"], "left_semi").select("code", F.explode(F.coalesce(*entries)).alias("mask")).distinct()


def near_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 2, node_limit: int = NODE_LIMIT
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``code`` (its fingerprint),
    ``component_id`` (the smallest id it is linked with), whether it is the
    group's first row (``first``), and its hash ``_row``."""
    prepare(docs.sparkSession)
    rows = written(
        docs.select(F.col(key).alias("id"), fingerprint(text, width).alias("code"), row_key(docs).alias("_row")), "fingerprints"
    )
    # of the rows with one fingerprint: the smallest id, null last, and its row
    lowest = F.min(F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("_row").alias("row")))
    codes = written(rows.groupBy("code").agg(lowest.alias("lowest")), "codes")
    linked = components(near_links(codes, distance, node_limit)).withColumnRenamed("node", "code")
    rooted = codes.join(linked, "code", "left").withColumn("root", F.coalesce("root", "code"))
    groups = rooted.groupBy("root").agg(F.min("lowest").alias("lowest"))
    named = written(join_hot(rooted.select("code", "root"), groups, "root").select("code", "lowest"), "code-groups")
    return join_hot(rows, named, "code").select(
        "id", "code", F.col("lowest.id").alias("component_id"), (F.col("_row") == F.col("lowest.row")).alias("first"), "_row"
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each near-duplicate group."""
    return only_rows(docs, near_groups(docs, key, text, width, distance).filter("first"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
