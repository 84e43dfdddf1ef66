"""Helpers the text operators share: written intermediates, row keys, skew-safe
joins and tables held once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.session import apply_recommended_conf, run_dir, ship_code, shared_dir

#: Texts can be long, so an Arrow batch to a Python worker is bounded in rows and bytes.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

_KEPT: dict = {}


def prepare(spark: SparkSession) -> None:
    """Session settings and code that the Python functions of these operators need."""
    apply_recommended_conf(spark)
    for key, value in BATCHES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    shared_dir(spark)
    ship_code(spark)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new Parquet folder under the shared folder.

    Later steps restart from these files when an executor is lost, and Spark
    knows their size, so it broadcasts the table in a join only when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(df: DataFrame):
    """A 128-bit digest over all columns of a row, maps included, to find the row
    again.  A null column is told from an empty one and from a null neighbour."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def join_hot(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where one value may hold a large share of ``left``.

    The second key makes Spark shuffle both sides for this join alone, even if
    one is already grouped by ``key``; adaptive execution can then split a hot
    value over several tasks.
    """
    twin = f"{key}_twin"
    return left.withColumn(twin, F.hash(key)).join(right.withColumn(twin, F.hash(key)), [key, twin], how).drop(twin)


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose hash ``_row`` stands in ``kept``; a row that
    is repeated in every column comes back once.  Keeps the columns of ``docs``."""
    marked = docs.withColumn("_row", row_key(docs))
    return (
        marked.join(kept.select("_row").distinct(), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
    )


def per_worker(key: Hashable, build: Callable[[], object]) -> object:
    """``build()``, made once per Python worker and kept for its later tasks until
    another job needs the memory."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]
