"""Mix documents from several sources to target weights.

Weighted fair queueing over a shuffled corpus: a document's virtual finish time
is the number of its source's words up to and with it, divided by the source's
target.  All passes over all documents are range-sorted by finish time and cut
where the total budget is reached, so every source comes near its target, and
any prefix of the sorted mix is in proportion too.  At the cut, a source's next
document is added, or its last one left out, if that brings it nearer to its target.

Texts are never moved.  Within a source the order is a hash of the document, so
the cut is a pair of hash limits per source, applied where the text is read.

A null source is a source of its own, the last one.  Null and empty texts have
size 0 and cost nothing.  Documents that are repeated in id and text are taken
alike.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.llm.work import prepare, written
from plantilla.operators.ordered import global_row_number, running_total
from plantilla.sources.tables import read_table

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the shuffled order; a source is summed slice by slice.
SLICES = 1024


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled_place(key: str, text: str) -> Column:
    """A document's place in the shuffled order: the same in every run."""
    return F.xxhash64(F.lit("mix"), F.col(key), F.col(text))


def lane(source: str | Column) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget: float, max_passes: int
) -> DataFrame:
    """Per source: its words, and the words the mix shall take from it.

    ``sizes`` has ``lane`` and ``source_size``.  Sources in code point order take ``weights`` in turn and share ``budget`` times all words.
    A source that would exceed ``max_passes`` times its size stops there and the
    rest is shared again, until none is above.
    """
    ranked = global_row_number(sizes, [F.col("lane") == "", "lane"], "_place")
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    rows = written(
        ranked.select("lane", "source_size", pick.alias("weight"), (F.col("source_size") * float(max_passes)).alias("most")),
        "mix-sources",
    )
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # each turn shares what the stopped sources leave; only two sums come back
    level = 0.0
    while True:
        stopped = F.col("most") <= F.col("weight") * F.lit(level)
        used, weight = rows.agg(F.sum(F.when(stopped, F.col("most"))), F.sum(F.when(~stopped, F.col("weight")))).first()
        raised = (budget * total - (used or 0.0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return rows.select("lane", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def finish_times(sized: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """One row per document and pass with its virtual finish time."""
    slice_of = F.shiftrightunsigned(F.col("place").bitwiseXOR(F.lit(-(2**63))), 64 - SLICES.bit_length() + 1)
    upto = running_total(sized.withColumn("_slice", slice_of), ["lane"], ["place"], F.col("size"), "upto", bucket="_slice")
    timed = upto.join(targets, "lane")
    times = F.transform(
        F.sequence(F.lit(0), F.lit(passes - 1)), lambda k: (F.col("upto") + k * F.col("source_size")) / F.col("target")
    )
    return timed.select("lane", "place", "size", F.posexplode(times).alias("turn", "finish")).filter("finish IS NOT NULL")


def cut_at_budget(times: DataFrame, words: float) -> DataFrame:
    """The globally sorted mix; ``taken`` marks the part that fits ``words``."""
    by = ["finish", "place", "lane"]
    ordered = written(times.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_part", F.spark_partition_id()), "mix-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = ordered.groupBy("_part").agg(F.sum("size").alias("own")).withColumn("start", F.coalesce(F.sum("own").over(before), F.lit(0)))
    last = parts.filter(F.col("start") + F.col("own") > words).orderBy("_part").first()
    if last is None:
        return ordered.withColumn("taken", F.lit(True))
    upto = F.sum("size").over(Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, 0))  # within the partition of the cut
    edge = ordered.filter(F.col("_part") == last["_part"]).withColumn("_upto", upto + last["start"])
    edge = edge.withColumn("taken", F.col("_upto") <= words).drop("_upto")
    others = ordered.filter(F.col("_part") != last["_part"]).withColumn("taken", F.col("_part") < last["_part"])
    return others.unionByName(edge)


def last_places(mix: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """Per source and pass, the last place that the mix takes (``limits``)."""
    at = F.struct("turn", "place", "size")
    cut = mix.groupBy("lane").agg(
        *[F.max(F.when(F.col("taken") & (F.col("turn") == k), F.col("place"))).alias(f"_{k}") for k in range(passes)],
        F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0)).alias("words"),
        F.max(F.when(F.col("taken"), at)).alias("last"),
        F.min(F.when(~F.col("taken"), at)).alias("next"),
    )
    short = F.col("target") - F.col("words")
    more = F.coalesce(F.abs(short - F.col("next.size")) < F.abs(short), F.lit(False))
    less = F.coalesce(F.abs(short + F.col("last.size")) < F.abs(short), F.lit(False))

    def limit(k: int) -> Column:
        added = F.when(more & (F.col("next.turn") == k), F.col("next.place"))
        return added.when(less & (F.col("last.turn") == k), F.col("last.place") - 1).otherwise(F.col(f"_{k}"))

    return targets.join(cut, "lane", "left").select(
        "lane", "source_size", "target", F.array(*[limit(k) for k in range(passes)]).alias("limits")
    )


def mix_plan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_passes: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """``(sized, plan)``: the documents' sizes and places, and per source its
    target and, for each pass, the last place that the mix takes (``limits``)."""
    prepare(docs.sparkSession)
    sized = written(
        docs.select(
            F.col(key).alias("key"), lane(source).alias("lane"), word_count(text).alias("size"), shuffled_place(key, text).alias("place")
        ),
        "mix-sizes",
    )
    targets = written(
        source_targets(sized.groupBy("lane").agg(F.sum("size").alias("source_size")), weights, budget, max_passes), "mix-targets"
    )
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    mix = cut_at_budget(finish_times(sized.filter("size > 0"), targets, max_passes), total)
    plan = last_places(mix, targets, max_passes)
    return sized, written(plan, "mix-plan")


def times_taken(place: Column, limits: Column) -> Column:
    """How often the mix takes a document."""
    return F.size(F.filter(limits, lambda last: place <= last))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, each as often as the mix takes it, with
    the columns of ``docs``.  Documents without words are left out."""
    key, text, source = (options.get(k, d) for k, d in (("key", "doc_id"), ("text", "text"), ("source", "source")))
    _, plan = mix_plan(docs, **options)
    limits = plan.select(F.col("lane").alias("_lane"), F.col("limits").alias("_limits"))
    often = F.when(word_count(text) > 0, times_taken(shuffled_place(key, text), F.col("_limits"))).otherwise(0)
    return (
        docs.join(limits, lane(source) == F.col("_lane"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), often)))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized, plan = mix_plan(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return sized.join(plan, "lane").select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * times_taken(F.col("place"), F.col("limits"))).cast("long").alias("taken"),
    )
