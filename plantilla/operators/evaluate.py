"""Evaluate a load: classify every record, number the accepted ones and decide
what each repeated name would be offered.

Order of tests, the first that applies wins:

1. ``malformed``: a field cannot be typed or is too long (fatal);
2. ``non_positive``: age, height or value is zero or negative;
3. ``unknown_position``: the position matches no rule ignoring case;
4. ``null_name``;
5. ``repeat_same_number``: the name is stored, or was accepted earlier in this
   load, and the number the rule would offer it now is one it holds;
6. ``null_team``: a new name without a team (fatal);
7. ``repeat_other_number``: a repeat offered another number (fatal).

Tests 1-4 look at the row alone.  A name's first row that passes them, has a
team and is not stored is accepted; its later rows are repeats.  Repeats never
change state, so all accepted rows are numbered first and each repeat is then
compared with the holders that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantilla.operators.allocate import ACCEPTED, REPEAT, allocate, offers_in_one_pass, team_numbers
from plantilla.operators.ordered import ROWS_PER_BUCKET, arrival_splits
from plantilla.operators.validate import classify_position, non_positive, require_valid_rules
from plantilla.schema import (
    FATAL_REASONS,
    MALFORMED,
    NON_POSITIVE,
    NULL_NAME,
    NULL_TEAM,
    OVERFLOW_START,
    REPEAT_OTHER_NUMBER,
    REPEAT_SAME_NUMBER,
    UNKNOWN_POSITION,
)
from plantilla.session import materialize


def row_reason(df: DataFrame) -> DataFrame:
    """Add ``_pre``: the first of the row-local reasons (tests 1-4), or NULL."""
    reason = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(non_positive(df), F.lit(NON_POSITIVE))
        .when(F.col("label").isNull(), F.lit(UNKNOWN_POSITION))
        .when(F.col("nombre").isNull(), F.lit(NULL_NAME))
    )
    return df.withColumn("_pre", reason)


def evaluate_load(
    typed: DataFrame,
    rules: DataFrame,
    players: DataFrame,
    numbers: DataFrame,
    seq: str = "arrival_id",
    keep: tuple[str, ...] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    start: int = OVERFLOW_START,
) -> DataFrame:
    """One row per record of ``typed`` (the output of ``coerce_types`` with an
    order column ``seq``): ``seq``, ``keep`` columns, ``nombre``, ``equipo``,
    ``dorsal`` (NULL if rejected), ``reason`` (NULL if accepted) and ``fatal``.

    ``players`` (``nombre``, ``equipo``) and ``numbers`` (``jugador``, ``dorsal``)
    are the stored squad the load builds on.
    """
    require_valid_rules(rules)
    rows = row_reason(classify_position(typed, rules)).select(seq, *keep, "nombre", "equipo", "pref", "alt", "_pre")
    single = typed.count() <= rows_per_bucket and numbers.limit(rows_per_bucket + 1).count() <= rows_per_bucket
    if not single:
        rows = materialize(rows)
    teams = rows.select("equipo")
    stored = players.select("nombre", F.lit(True).alias("_stored")).dropDuplicates(["nombre"])
    rows = with_status(rows.join(stored, "nombre", "left"), ["nombre"], seq, single)
    holders = team_numbers(players, numbers)
    if single:
        offered = materialize(offers_in_one_pass(rows, holders, seq, start))
    else:
        offered = materialize(offers_by_team_size(rows, materialize(holders), seq, rows_per_bucket, start, teams))
    return decided(offered, holders.select(F.col("jugador").alias("nombre"), "dorsal"), ["nombre"], seq, keep)


def with_status(rows: DataFrame, who: list[str], seq: str, single: bool) -> DataFrame:
    """Add ``_status`` to the rows that pass the tests on the row alone: accepted,
    repeat, or without a team.  ``who`` names a player, ``_stored`` those that the
    squad already has.  With ``single``, all rows fit one bucket."""
    first = F.min(F.when(F.col("_pre").isNull() & F.col("equipo").isNotNull(), F.col(seq)))
    if single:
        rows = rows.withColumn("_first", first.over(Window.partitionBy(*who)))
    else:
        rows = rows.join(rows.filter("nombre IS NOT NULL").groupBy(*who).agg(first.alias("_first")), who, "left")
    status = (
        F.when(F.col("_pre").isNotNull(), None)
        .when(F.col("_stored"), F.lit(REPEAT))
        .when(F.col(seq) == F.col("_first"), F.lit(ACCEPTED))
        .when(F.col(seq) > F.col("_first"), F.lit(REPEAT))
        .otherwise(F.lit(NULL_TEAM))
    )
    return rows.withColumn("_status", status).drop("_first", "_stored")


def with_offers(
    rows: DataFrame, holders: DataFrame, seq: str, splits: list[float], single: bool, start: int = OVERFLOW_START
) -> DataFrame:
    """Add ``_offer``: the number that an accepted row gets, or that a repeat would be
    offered at its arrival, on top of ``holders`` (``equipo, dorsal, jugador``)."""
    if single:
        return offers_in_one_pass(rows, holders, seq, start)
    accepted = rows.filter(F.col("_status") == ACCEPTED).select(seq, "nombre", "equipo", "pref", "alt")
    repeats = rows.filter(F.col("_status") == REPEAT).select(seq, "nombre", "equipo", "pref", "alt")
    # read in many branches below
    holders = materialize(holders)
    probes = repeats.filter(F.col("equipo").isNotNull()).select(seq, "equipo")
    numbered, overflow = allocate(accepted, holders.select("equipo", "dorsal").distinct(), seq, splits, probes=probes, start=start)
    numbered = materialize(numbered.select(seq, "nombre", "equipo", "dorsal"))
    offers = numbered.select(seq, F.col("dorsal").alias("_offer")).unionByName(offer_to_repeats(repeats, overflow, numbered, holders, seq))
    return rows.join(offers, seq, "left")


def offers_by_team_size(
    rows: DataFrame, holders: DataFrame, seq: str, rows_per_bucket: int, start: int = OVERFLOW_START, teams: DataFrame | None = None
) -> DataFrame:
    """Add ``_offer`` as ``with_offers`` does, to a load of any size.  Teams do not depend
    on each other, so those that fit a bucket are dealt out by team and numbered in one
    pass.  Only the rows of larger teams are cut into arrival buckets.

    ``teams`` is the ``equipo`` of all rows, for callers that have it at less cost."""
    teams = rows.select("equipo") if teams is None else teams
    sizes = teams.unionByName(holders.select("equipo")).groupBy("equipo").count()
    # one name for each full bucket at most
    large = [r[0] for r in sizes.filter(F.col("count") > rows_per_bucket).select("equipo").collect()]
    if not large:
        return offers_in_one_pass(rows, holders, seq, start)
    named = F.col("equipo").isin([team for team in large if team is not None])
    is_large = F.when(F.col("equipo").isNull(), F.lit(None in large)).otherwise(named)
    rows = materialize(rows)
    own = rows.filter(is_large)
    bucketed = with_offers(own, holders.filter(is_large), seq, arrival_splits(own, seq, rows_per_bucket), False, start)
    return offers_in_one_pass(rows.filter(~is_large), holders.filter(~is_large), seq, start).unionByName(bucketed)


def offer_to_repeats(repeats: DataFrame, overflow: DataFrame, numbered: DataFrame, holders: DataFrame, seq: str) -> DataFrame:
    """``_offer`` for each repeat: the number the rule would offer it at arrival.

    The preferred and alternate checks ignore numbers the name itself holds;
    the search from 13 does not.
    """
    core = holders.filter(F.col("dorsal") < OVERFLOW_START)
    stored_count = core.groupBy("equipo", "dorsal").agg(F.countDistinct("jugador").alias("_stored_n"))
    given = numbered.filter(F.col("dorsal") < OVERFLOW_START).select(
        "equipo", "dorsal", F.col("nombre").alias("_given_to"), F.col(seq).alias("_given_at")
    )
    slots = stored_count.join(given, ["equipo", "dorsal"], "full")
    r = repeats.join(overflow.select(seq, "_offer_overflow"), seq, "left")
    for number, tag in (("pref", "p"), ("alt", "a")):
        s = slots.select("equipo", F.col("dorsal").alias(number), "_stored_n", "_given_to", "_given_at")
        own = core.select("equipo", F.col("jugador").alias("nombre"), F.col("dorsal").alias(number), F.lit(1).alias("_own")).distinct()
        r = r.join(s, ["equipo", number], "left").join(own, ["equipo", "nombre", number], "left")
        by_stored = F.coalesce("_stored_n", F.lit(0)) - F.coalesce("_own", F.lit(0)) > 0
        by_new = F.coalesce((F.col("_given_at") < F.col(seq)) & (F.col("_given_to") != F.col("nombre")), F.lit(False))
        r = r.withColumn(f"_{tag}_blocked", by_stored | by_new).drop("_stored_n", "_given_to", "_given_at", "_own")
    offer = (
        F.when(~F.col("_p_blocked"), F.col("pref"))
        .when(F.col("alt").isNotNull() & ~F.col("_a_blocked"), F.col("alt"))
        .otherwise(F.col("_offer_overflow"))
    )
    return r.select(seq, offer.cast("int").alias("_offer"))


def decided(offered: DataFrame, held: DataFrame, who: list[str], seq: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The outcome of rows with ``_pre``, ``_status`` and ``_offer``.  A repeat is
    harmless if the name holds the number it is offered: one of ``held``, or the one
    that its accepted row received."""
    given = offered.filter(F.col("_status") == ACCEPTED).select(*who, F.col("_offer").alias("dorsal"))
    holds = given.unionByName(held).distinct().withColumnRenamed("dorsal", "_offer").withColumn("_holds", F.lit(True))
    # only repeats are looked up; they are few in most loads
    is_repeat = F.col("_status").eqNullSafe(F.lit(REPEAT))
    rows = offered.filter(is_repeat).join(holds, [*who, "_offer"], "left")
    rows = rows.unionByName(offered.filter(~is_repeat).withColumn("_holds", F.lit(None).cast("boolean")))
    repeat = F.when(F.col("_holds"), F.lit(REPEAT_SAME_NUMBER)).otherwise(F.lit(REPEAT_OTHER_NUMBER))
    reason = F.coalesce("_pre", F.when(F.col("_status") == REPEAT, repeat).when(F.col("_status") == NULL_TEAM, F.lit(NULL_TEAM)))
    dorsal = F.when(F.col("_status") == ACCEPTED, F.col("_offer"))
    result = rows.select(seq, *keep, "nombre", "equipo", dorsal.alias("dorsal"), reason.alias("reason"))
    return result.withColumn("fatal", F.coalesce(F.col("reason").isin(*FATAL_REASONS), F.lit(False)))


def load_outcome(
    typed: DataFrame, rules: DataFrame, players: DataFrame, numbers: DataFrame, seq: str = "arrival_id", keep=()
) -> DataFrame:
    """``evaluate_load`` projected to the load result columns."""
    res = evaluate_load(typed, rules, players, numbers, seq=seq, keep=keep)
    return res.select(seq, *keep, "nombre", "equipo", "dorsal", "reason", "fatal")


def rejected_rows(outcome: DataFrame, seq: str = "arrival_id") -> DataFrame:
    """The rejected rows of a load outcome, with reason and fatal flag."""
    return outcome.filter(F.col("reason").isNotNull()).select(seq, "nombre", "equipo", "reason", "fatal")


def reject_reason_summary(outcome: DataFrame) -> DataFrame:
    return (
        outcome.filter(F.col("reason").isNotNull())
        .groupBy("reason", "fatal")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def first_fatal(outcome: DataFrame, seq: str = "arrival_id") -> DataFrame:
    """The fatal row with the lowest ``seq``, if any (a distributed top-1)."""
    return outcome.filter(F.col("fatal")).orderBy(seq).limit(1).select(seq, "nombre", "reason")
