"""Ranked lexical search: the best documents for each item of a query table.

A first pass counts the items' terms in every document and gathers the corpus
counts.  A second pass goes through the documents in blocks.  For each item, the
terms' presence bitmaps are laid over one another, so that every document gets a
mask of the terms it holds, and documents are grouped by mask.  No document can
score above its mask's maximum, reached with the block's highest term counts and
shortest text.  Masks are evaluated by descending maximum until it falls below
the worst score in a full list; that list carries over from block to block.  The
tasks' short lists are merged in two steps.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
only A-Z lower-cased.  Null and empty texts have none: such documents are never
found, such items find nothing.  Equal scores go by ascending id, null last.
Documents that repeat an id are ranked one by one; items repeated in id and text
are searched for once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.work import prepare, written
from plantilla.sources.tables import read_table

#: A term's bytes: A-Z in lower case, all else of ASCII but letters and digits as a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Items whose terms are handed to the tasks at once, and cells of a block's count matrix.
ITEMS, CELLS = 5_000, 8_000_000
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def contribution(count, length):
    """What a term adds for each point of its weight, given its count and the text's relative length."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def _counted(index: dict[bytes, int]):
    """Per document: its id, its number of terms, and which of the wanted terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                own = terms(text)
                sizes.append(len(own))
                ids = np.fromiter(map(index.get, own, repeat(-1)), np.int64, len(own))
                found.append(ids[ids >= 0] + row * len(index))
            cells, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(index)).astype(np.int32)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), lists(cells % max(1, len(index))), lists(counts)], ["id", "size", "terms", "counts"]
            )

    return run


def mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by the terms they hold.  ``present`` has a row of bits per
    term; returns the distinct masks, a row of bits each, and each document's mask."""
    packed = np.ascontiguousarray(np.packbits(present, axis=0).T)
    _, first, mask = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return present[:, first].T, mask


class Lists:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.items, self.weights, self.k = items, weights, k
        self.scores = [np.zeros(0, np.int64)] * len(items)
        self.ids = [np.zeros(0, np.int64)] * len(items)

    def add(self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> None:
        """Take a block of documents with ``counts`` per term and document."""
        highest = self.weights * contribution(counts.max(1), lengths.min())
        held = counts > 0
        for item, own in enumerate(self.items):
            some = np.flatnonzero(held[own].any(0))
            if len(some):
                self._search(item, own, some, ids, lengths, counts, held, highest)

    def _search(self, item, own, some, ids, lengths, counts, held, highest) -> None:
        masks, mask = mask_groups(held[np.ix_(own, some)])
        most = masks @ highest[own]
        order = np.argsort(-most, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # documents in the order of their masks, and where each mask's documents end
        by_mask = np.argsort(place[mask], kind="stable")
        ends = np.cumsum(np.bincount(place[mask], minlength=len(order)))
        done, together = 0, 16
        while done < len(order):
            scores = self.scores[item]
            if len(scores) == self.k and most[order[done]] < scores[-1]:
                return
            upto = min(done + together, len(order))
            docs = some[by_mask[ends[done - 1] if done else 0 : ends[upto - 1]]]
            new = (self.weights[own, None] * contribution(counts[np.ix_(own, docs)].astype(np.int64), lengths[docs])).sum(0)
            good = new > 0
            self._merge(item, new[good], ids[docs[good]])
            done, together = upto, 2 * together

    def _merge(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]


def _best(items: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = Lists(items, weights, k)
        for batch in batches:
            step = max(1, CELLS // len(weights))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                sizes = part.column("size").to_numpy()
                found = part.column("terms")
                counts = np.zeros((len(weights), part.num_rows), np.int64)
                rows = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
                counts[found.flatten().to_numpy(), rows] = part.column("counts").flatten().to_numpy()
                ids = part.column("id").fill_null(NO_ID).to_numpy()
                lists.add(ids, 50 + 50 * sizes * documents // all_terms, counts)
        sizes = [len(s) for s in lists.scores]
        ids = np.concatenate(lists.ids)
        columns = [
            pa.array(np.repeat(np.arange(len(items)), sizes), pa.int32()),
            pa.array([TaskContext.get().partitionId()] * len(ids), pa.int32()),
            pa.array(ids, pa.int64(), mask=ids == NO_ID),
            pa.array(np.concatenate(lists.scores)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "part", "doc_id", "score"])

    return run


def _search_block(items: list, docs: DataFrame, k: int) -> DataFrame | None:
    """``item`` (a position in ``items``), ``doc_id``, ``score`` and ``rank``."""
    spark = docs.sparkSession
    wanted = [sorted(set(terms(text))) for _, text in items]
    index = {term: i for i, term in enumerate(sorted({t for own in wanted for t in own}))}
    if not index:
        return None
    rows = docs.mapInArrow(_counted(index), "id long, size long, terms array<int>, counts array<int>")
    rows = written(rows.filter("size > 0"), "term-counts")
    documents, all_terms = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not documents:
        return None
    # one row per wanted term
    holding = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(index))], np.int64)
    own = [np.array([index[t] for t in terms_], np.int64) for terms_ in wanted]
    best = rows.filter(F.size("terms") > 0).mapInArrow(
        _best(own, weights, documents, all_terms, k), "item int, part int, doc_id long, score long"
    )
    for part in (F.pmod("part", F.lit(1024)), F.lit(0)):
        order = Window.partitionBy("item", "part").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        best = best.withColumn("part", part).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.drop("part")


def search(
    items: DataFrame, docs: DataFrame, k: int = 50, item: str = "item_id", key: str = "doc_id", text: str = "text", at_once: int = ITEMS
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item."""
    spark = docs.sparkSession
    prepare(spark)
    asked = written(items.select(F.col(item).cast("long").alias("item_id"), F.col(text).alias("text")).distinct(), "items")
    blocks = -(-asked.count() // at_once)
    docs = docs.select(F.col(key).cast("long"), F.col(text))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        best = _search_block(part, docs, k)
        if best is not None:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(part)], "item int, item_id long")
            found = found.union(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
