"""Near-duplicate groups by word shingles, with MinHash sketches to find candidates.

A text's set holds its distinct word shingles.  Fast similarity sketching fills the
sketch in rounds: every round throws all shingles into hashed bins, a bin keeps the
least value of the first round that reached it, and a second series of rounds gives
each bin in turn the least shingle of all, so every coordinate is filled, however
small the set.  Coordinates agree as often as two sets overlap, with the
concentration of independent draws.  Bands of coordinates name buckets.

Texts with equal sets are one node.  Nodes of a bucket are compared on their full
sets: first each with one centre of the bucket, which joins most of a group without
comparing all its pairs.  Where a bucket still holds several groups, the members of
the smaller ones are compared with the whole largest group, once for all buckets,
and with one another.  So every two nodes that share a bucket are either in one group
or compared.  At a similarity of 0.8, two sets share no bucket with a chance below
one in 100,000.

Words are runs of anything but ASCII white space, after lower-casing A-Z.  A text
with fewer words than a shingle is one shingle; one without words (null, empty) has
an empty set and is linked with nothing.  Shingles are told apart by 64-bit hashes.
Null ids never name a group that has another id; repeated rows are in one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from plantilla.llm.components import components
from plantilla.llm.runs import gather
from plantilla.llm.simhash import shingle_hashes
from plantilla.llm.work import join_hot, prepare, written
from plantilla.sources.tables import read_table

BANDS, ROWS = 30, 5
BINS = BANDS * ROWS
#: Nodes on each side of a tile that is compared in one go.
TILE = 512


def _mixed(values: np.ndarray, turn: int) -> np.ndarray:
    """An independent hash of 64-bit values for every ``turn``."""
    with np.errstate(over="ignore"):
        h = values + np.uint64(turn + 1) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set."""
    out = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros(out.shape, bool)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        hashed = _mixed(values, turn)
        # the first rounds throw the shingles over all bins, the last give each bin its turn
        place = hashed % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        least = np.full(out.size, np.iinfo(np.uint64).max, np.uint64)
        at = owner * bins + place.astype(np.int64)
        np.minimum.at(least, at, hashed // np.uint64(bins))
        reached = np.zeros(out.size, bool)
        reached[at] = True
        new = reached.reshape(out.shape) & ~filled
        out[new] = least.reshape(out.shape)[new] * np.uint64(2 * bins) + np.uint64(turn)
        filled |= new
        waiting = ~filled.all(1)[owner]
        values, owner = values[waiting], owner[waiting]
    return out


def buckets(sketch: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """For each set, the buckets named by its bands of ``rows`` coordinates."""
    bands = sketch.reshape(len(sketch), -1, rows)
    named = _mixed(np.arange(bands.shape[1], dtype=np.uint64), 0) + np.zeros((len(sketch), 1), np.uint64)
    for i in range(rows):
        named = _mixed(named ^ bands[:, :, i], i + 1)
    return named.view(np.int64)


def shingle_sets(text: str | Column, width: int) -> Column:
    """A text's shingle set: its size, a digest, its sorted hashes and its buckets."""

    @F.pandas_udf("struct<size: long, digest: binary, hashes: binary, buckets: array<long>>")
    def made(texts: pd.Series) -> pd.DataFrame:
        sets = [np.unique(np.array(shingle_hashes(t, width), np.uint64)) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        own: list = [[]] * len(sets)
        for start in range(0, len(full), 128):
            part = full[start : start + 128]
            for i, row in zip(part, buckets(sketches([sets[i] for i in part]))):
                own[i] = row
        packed = [s.astype("<u8").tobytes() for s in sets]
        return pd.DataFrame(
            {"size": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(p) for p in packed], "hashes": packed, "buckets": own}
        )

    return made(F.coalesce(text, F.lit("")))


def alike(shared, left, right, percent: int):
    """Whether sets with ``shared`` common members reach the similarity."""
    return 100 * shared >= percent * (left + right - shared)


@F.pandas_udf(LongType())
def shared_members(left: pd.Series, right: pd.Series) -> pd.Series:
    """Common members of two packed sets."""
    unpack = lambda packed: np.frombuffer(packed, "<u8")
    both = (np.concatenate([unpack(a), unpack(b)]) for a, b in zip(left, right))
    return pd.Series([len(s) - len(np.unique(s)) for s in both], dtype="int64")


def _links_of_tile(percent: int):
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Links that join nodes of different groups, by the left side's postings."""
        out: list[tuple[int, int]] = []
        if len(left) and len(right):
            sets = [np.frombuffer(h, "<u8") for h in left["hashes"]]
            sizes = np.array([len(s) for s in sets])
            members, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(members, kind="stable")
            members, holder = members[order], holder[order]
            nodes, groups = left["node"].to_numpy(), left["root"].to_numpy()
            for node, group, packed in zip(right["node"], right["root"], right["hashes"]):
                own = np.frombuffer(packed, "<u8")
                first, last = np.searchsorted(members, own, "left"), np.searchsorted(members, own, "right")
                shared = np.bincount(holder[gather(np.arange(len(members)), first, last - first)], minlength=len(sets))
                near = np.flatnonzero(alike(shared, sizes, len(own), percent) & (groups != group))
                # one link to each other group is enough to join it
                near = near[np.unique(groups[near], return_index=True)[1]]
                out += [(node, other) for other in nodes[near].tolist()]
        return pd.DataFrame(out, columns=["node", "root"], dtype="int64")

    return search


def _parts(rows: DataFrame, tile: int) -> DataFrame:
    """Per compared set of nodes, into how many parts of about ``tile`` it is cut."""
    return rows.groupBy("kind", "of").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))


def links_between_groups(filed: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, tile: int = TILE) -> DataFrame:
    """Links between nodes that share a bucket but not yet a group.

    ``filed`` has ``bucket, node``, ``groups`` the ``node, root`` of linked nodes."""
    rooted = join_hot(filed, groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    in_bucket = rooted.groupBy("bucket", "root").count()
    several = in_bucket.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("count", "root")).alias("most")).filter("n > 1")
    rest = join_hot(rooted, several.select("bucket", "n", F.col("most.root").alias("largest")), "bucket").filter("root <> largest")
    rest = written(rest, "between-groups")
    # against the largest group as a whole, once however many buckets they share
    guests = rest.select(F.lit(0).alias("kind"), F.col("largest").alias("of"), "node", "root").distinct()
    wanted = guests.select("of").distinct().withColumnRenamed("of", "root")
    named = filed.select("node").distinct().join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    hosts = join_hot(named, wanted, "root").select(F.lit(0).alias("kind"), F.col("root").alias("of"), "node", "root")
    # and the others of a bucket against one another
    others = rest.filter("n > 2").select(F.lit(1).alias("kind"), F.col("bucket").alias("of"), "node", "root")
    left, right = written(hosts.union(others), "tile-hosts"), written(guests.union(others), "tile-guests")
    parts = _parts(left, tile).withColumnRenamed("parts", "lefts").join(_parts(right, tile).withColumnRenamed("parts", "rights"), ["kind", "of"])

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        placed = rows.withColumn("salt", F.hash("of")).join(parts.withColumn("salt", F.hash("of")), ["kind", "of", "salt"])
        found = join_hot(placed.select("kind", "of", "node", "root", part, every), sets, "node")
        # new columns on each side, as both come from the same table
        return found.select(*[F.col(c).alias(c) for c in found.columns])

    tiles = ["kind", "of", "left", "right"]
    pairs = dealt(left, "lefts", "rights").groupBy(*tiles).cogroup(dealt(right, "rights", "lefts").groupBy(*tiles))
    return pairs.applyInPandas(_links_of_tile(percent), "node long, root long")


def shingle_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, tile: int = TILE
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over texts whose sets overlap by ``percent`` or more."""
    prepare(docs.sparkSession)
    rows = written(
        docs.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("node"), shingle_sets(text, width).alias("s")).select("id", "node", "s.*"),
        "shingle-sets",
    )
    lowest = F.min(F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"))).alias("lowest")
    equal = written(rows.filter("size > 0").groupBy("digest").agg(F.min("node").alias("node"), lowest), "equal-sets")
    filed = rows.join(equal.select("node"), "node", "left_semi").select("node", F.explode("buckets").alias("bucket"))
    centre = F.min(F.struct(F.xxhash64("bucket", "node").alias("turn"), "node"))
    shared = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), centre.alias("centre")).filter("n > 1")
    filed = written(join_hot(filed, shared.select("bucket", F.col("centre.node").alias("centre")), "bucket"), "buckets")
    # a table of its own, so that Spark knows how small it is and need not shuffle all sets
    nodes = written(filed.select("node").distinct(), "compared-nodes")
    sets = written(rows.join(nodes, "node", "left_semi").select("node", "size", "hashes"), "compared-sets")
    pairs = filed.filter("node <> centre").select("node", "centre").distinct()
    centres = sets.select(F.col("node").alias("centre"), F.col("size").alias("centre_size"), F.col("hashes").alias("centre_hashes"))
    # sets of too different sizes cannot be alike
    fits = alike(F.least("size", "centre_size"), F.col("size"), F.col("centre_size"), percent)
    compared = join_hot(join_hot(pairs, centres, "centre"), sets, "node").filter(fits)
    found = compared.withColumn("shared", shared_members("hashes", "centre_hashes"))
    near = written(found.filter(alike(F.col("shared"), F.col("size"), F.col("centre_size"), percent)).select("node", F.col("centre").alias("root")), "near-centres")
    more = links_between_groups(filed.select("bucket", "node"), components(near), sets.select("node", "hashes"), percent, tile)
    linked = components(near.union(more))
    rooted = equal.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = join_hot(rooted.select("digest", "root"), rooted.groupBy("root").agg(F.min("lowest").alias("lowest")), "root")
    found = join_hot(rows.select("id", "size", "digest"), named.select("digest", "lowest"), "digest", "left")
    return found.select("id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("lowest.id")).otherwise(F.col("id")).alias("component_id"))


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one stays."""
    groups = shingle_groups(read_table(spark, folder, "documents").select("doc_id", "text"), width=2)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))
