"""Releases and transfers recorded after the squad was stored.

Events apply in order of ``effective_on``, ``recorded_at``, ``exit_id``.  A
release removes the player and their number rows; a transfer changes team and
keeps numbers unchecked.  Transfers without destination, events naming no
player still stored, and copies of an applied event are ignored.

The final state needs no sequential replay: a player is gone if any release
names them, and otherwise takes the destination of their last transfer.  Only
transfer flows need each transfer's previous team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.operators.allocate import allocate, team_numbers
from plantilla.operators.ordered import arrival_splits, global_row_number
from plantilla.operators.validate import classify_position
from plantilla.session import materialize

COPY_KEY = ["nombre", "kind", "to_equipo", "effective_on"]


def _event_key() -> F.Column:
    return F.struct("effective_on", "recorded_at", "exit_id")


def first_recordings(exits: DataFrame) -> DataFrame:
    """Releases, and transfers with a destination, without later copies; ``_key`` is their order."""
    ev = exits.filter((F.col("kind") == "release") | ((F.col("kind") == "transfer") & F.col("to_equipo").isNotNull()))
    firsts = ev.groupBy(*COPY_KEY).agg(F.min(F.struct("recorded_at", "exit_id")).alias("_first"))
    ev = firsts.select(*COPY_KEY, F.col("_first.recorded_at").alias("recorded_at"), F.col("_first.exit_id").alias("exit_id"))
    return ev.withColumn("_key", _event_key())


def applicable_events(players: DataFrame, exits: DataFrame, day=None) -> DataFrame:
    """Events that take effect (on or before ``day`` if given) for stored players,
    with copies removed and events after the player's release dropped."""
    ev = exits if day is None else exits.filter(F.col("effective_on") <= F.lit(day))
    ev = first_recordings(ev.join(players.select("nombre"), "nombre", "left_semi"))
    released = ev.filter(F.col("kind") == "release").groupBy("nombre").agg(F.min("_key").alias("_release"))
    ev = ev.join(released, "nombre", "left")
    return ev.filter(F.col("_release").isNull() | (F.col("_key") <= F.col("_release")))


def apply_squad_exits(players: DataFrame, numbers: DataFrame, exits: DataFrame, day=None):
    """The squad after the events: ``(players, numbers)`` with released players
    and their number rows removed and transferred players in their new team."""
    ev = applicable_events(players, exits, day)
    per_player = ev.groupBy("nombre").agg(
        F.max(F.when(F.col("kind") == "release", True)).alias("_released"),
        F.max_by(F.when(F.col("kind") == "transfer", F.col("to_equipo")), F.when(F.col("kind") == "transfer", F.col("_key"))).alias("_to"),
    )
    joined = players.join(per_player, "nombre", "left")
    kept = joined.filter(F.col("_released").isNull())
    after = kept.withColumn("equipo", F.coalesce(F.col("_to"), F.col("equipo"))).select(*players.columns)
    gone = per_player.filter(F.col("_released")).select(F.col("nombre").alias("jugador"))
    nums = numbers.join(gone, "jugador", "left_anti")
    return after, nums


def with_neighbour(events: DataFrame, who: list[str], columns: list[str], step: int) -> DataFrame:
    """Add ``_near``: the ``columns`` of the event ``step`` places on in the same
    player's order, NULL if there is none.

    The events are numbered in one global order by (player, event); range
    partitioning spreads even one player's events over many tasks, and the
    neighbour is then found by an equi-join on that unique number."""
    ranked = global_row_number(events, [*who, "_key"], "_rn")
    near = ranked.select((F.col("_rn") - step).alias("_rn"), F.struct(*who).alias("_whose"), F.struct(*columns).alias("_near"))
    linked = ranked.join(near, "_rn", "left")
    return linked.withColumn("_near", F.when(F.col("_whose") == F.struct(*who), F.col("_near"))).drop("_rn", "_whose")


def with_team_left(events: DataFrame, who: list[str]) -> DataFrame:
    """Applied releases and transfers with the team that the player left: the
    destination of their previous transfer, else the team ``_stored``."""
    linked = with_neighbour(events.select(*who, "kind", "_key", "to_equipo", "_stored"), who, ["to_equipo"], -1)
    left = F.when(F.col("_near").isNotNull(), F.col("_near.to_equipo")).otherwise(F.col("_stored"))
    return linked.select(*who, "kind", left.alias("from_equipo"), "to_equipo", "_key", "_key.*")


def applied_moves(players: DataFrame, exits: DataFrame) -> DataFrame:
    """Every applied release and transfer of stored players with the team they left."""
    ev = applicable_events(players, exits)
    return with_team_left(ev.join(players.select("nombre", F.col("equipo").alias("_stored")), "nombre"), ["nombre"])


def transfer_flows(players: DataFrame, exits: DataFrame) -> DataFrame:
    """Applied transfers per (from team, to team)."""
    transfers = applied_moves(players, exits).filter(F.col("kind") == "transfer")
    return transfers.groupBy("from_equipo", "to_equipo").agg(F.count(F.lit(1)).alias("transfers"))


def duplicate_exit_events(exits: DataFrame) -> DataFrame:
    """Later copies of each exit event, paired with the first recording."""
    firsts = exits.groupBy(*COPY_KEY).agg(F.min(F.struct("recorded_at", "exit_id")).alias("_first"))
    f = firsts.select(
        *[F.col(c).alias("_f_" + c) for c in COPY_KEY],
        F.col("_first.exit_id").alias("first_exit_id"),
        F.col("_first.recorded_at").alias("_first_at"),
    )
    cond = None
    for c in COPY_KEY:
        part = F.col(c).eqNullSafe(F.col("_f_" + c))
        cond = part if cond is None else cond & part
    joined = exits.join(f, cond, "inner").filter(F.col("exit_id") != F.col("first_exit_id"))
    lag_us = F.unix_micros("recorded_at") - F.unix_micros("_first_at")
    return joined.select("exit_id", "first_exit_id", F.floor(lag_us / F.lit(1000000)).cast("long").alias("lag_seconds"))


def unmatched_exits(players: DataFrame, exits: DataFrame) -> DataFrame:
    """Events that cannot be applied: unknown player, else transfer without destination."""
    known = players.select("nombre").distinct().withColumn("_known", F.lit(True))
    ev = exits.join(known, "nombre", "left")
    problem = F.when(F.col("_known").isNull(), F.lit("unknown_player")).when(
        (F.col("kind") == "transfer") & F.col("to_equipo").isNull(), F.lit("no_destination")
    )
    return ev.select("exit_id", "nombre", problem.alias("problem")).filter(F.col("problem").isNotNull())


def repair_shared_numbers(players: DataFrame, numbers: DataFrame, exits: DataFrame, rules: DataFrame) -> DataFrame:
    """New numbers for players who share one with a team-mate after the exits:
    ``(equipo, nombre, old_dorsal, new_dorsal)``.

    The first to come keeps a shared number: players who never moved by
    ``loaded_at`` and name, then the others by their last transfer.  In that order
    the rest are numbered as new arrivals are."""
    after, nums = apply_squad_exits(players, numbers, exits)
    moved = applicable_events(players, exits).filter(F.col("kind") == "transfer").groupBy("nombre").agg(F.max("_key").alias("_moved"))
    came = F.struct("_moved", F.when(F.col("_moved").isNull(), F.col("loaded_at")).alias("_at"), "nombre")
    people = after.join(moved, "nombre", "left").select("nombre", "posicion", came.alias("_came"))
    held = materialize(team_numbers(after, nums))
    shared = held.groupBy("equipo", "dorsal").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    holders = held.join(shared, ["equipo", "dorsal"]).withColumnRenamed("jugador", "nombre").join(people, "nombre")
    keepers = holders.groupBy("equipo", "dorsal").agg(F.min("_came").alias("_first"))
    given_up = holders.join(keepers, ["equipo", "dorsal"]).filter(F.col("_came") != F.col("_first"))
    given_up = classify_position(given_up.select("equipo", "nombre", "posicion", "_came", F.col("dorsal").alias("old_dorsal")), rules)
    # a position without a rule asks for number 0, which every team holds, and so gets one from 13
    asks = given_up.select("equipo", "nombre", "old_dorsal", "_came", F.coalesce("pref", F.lit(0)).alias("pref"), "alt")
    taken = held.select("equipo", "dorsal").unionByName(asks.select("equipo", F.lit(0).alias("dorsal"))).distinct()
    asks = materialize(global_row_number(asks, ["_came", "old_dorsal"], "_turn").drop("_came"))
    numbered, _ = allocate(asks, taken, "_turn", arrival_splits(asks, "_turn"))
    return numbered.select("equipo", "nombre", "old_dorsal", F.col("dorsal").alias("new_dorsal"))
