"""Exit events applied to the stored squad as they are recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantilla.operators.exits import apply_squad_exits
from plantilla.session import materialize
from plantilla.sources.store import SquadStore, combined_squad
from plantilla.streaming.feed import _path_exists, micro_batch, write_micro_batch


def start_apply_exits(stream: DataFrame, store: SquadStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of exit events to the players they name.  Only these
    players are read from the squad and written, as a change set; the files of the
    squad stay as they are.

    An event may be recorded after later ones have been applied.  So a player is
    kept as they stood before their first event, with the log of events since, and
    is derived anew from both; the result does not depend on batch boundaries.
    """
    log, before = f"{store.root}/exit_log", f"{store.root}/before_exits"

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        spark, name = batch.sparkSession, micro_batch(batch, epoch)
        write_micro_batch(batch.withColumn("applied", F.current_timestamp()), name, log)
        logged = spark.read.parquet(log)
        named = materialize(logged.filter((F.col("micro_batch") == name) & F.col("nombre").isNotNull()).select("nombre").distinct())
        events = materialize(logged.join(named, "nombre", "left_semi"))
        part = f"{before}/micro_batch={name.replace(' ', '-')}"
        if not _path_exists(spark, part):
            fresh = store.rows_of(named)
            if _path_exists(spark, before):
                # moved players are not fresh: they come from a load that is already kept
                fresh = fresh.join(spark.read.parquet(before).select("nombre", "load_id", "batch_id"), ["nombre", "load_id", "batch_id"], "left_anti")
            start = events.filter(F.col("micro_batch") == name).agg(F.min("applied")).first()[0]
            fresh.withColumn("since", F.lit(start)).write.parquet(part)
        kept = spark.read.parquet(before).join(named, "nombre", "left_semi")
        latest = kept.groupBy("nombre").agg(F.max("since").alias("since"))
        kept = materialize(kept.join(latest, ["nombre", "since"]))
        players = kept.drop("dorsal", "micro_batch").dropDuplicates(["nombre"])
        numbers = kept.filter("dorsal IS NOT NULL").select(F.col("nombre").alias("jugador"), "dorsal")
        due = events.join(latest, "nombre").filter(F.col("applied") >= F.col("since")).select(*batch.columns)
        after, held = apply_squad_exits(players, numbers, due)
        store.change(kept, materialize(combined_squad(after, held)))

    writer = stream.writeStream.queryName("apply_exits").option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
