"""Shirt-number allocation: preferred number, then alternate, then the lowest
free number from 13, per team and in arrival order.

The sequential rule has a closed form.  Preferred numbers, alternates and
numbers from 13 never overlap, and each alternate belongs to one preferred
number, so positions only interact through the overflow counter:

1. ``r`` = arrival rank within (team, preferred number); the row takes the
   ``r``-th of [pref, alt] that the team does not already hold, if any.
2. ``k`` = arrival rank within the team among rows still without a number;
   the row takes the ``k``-th number from 13 that the team does not hold.

Both ranks are skew-safe running totals (see ``ordered``).  The ``k``-th free
number is ``12 + k + #{held h >= 13 : free numbers below h < k}``, found with a
second running total over the held numbers' gap counts, never by collecting a
team's numbers into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantilla.operators.ordered import ROWS_PER_BUCKET, running_total, value_bucket, with_arrival_bucket
from plantilla.schema import OVERFLOW_START
from plantilla.session import materialize

#: What a row of a load is to the squad: a new player, or one it knows.
ACCEPTED, REPEAT = "accepted", "repeat"


def team_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Numbers held per team: ``(equipo, dorsal, jugador)``, one row per distinct
    (player, number) whose name matches a stored player exactly."""
    p = players.select("nombre", "equipo").dropDuplicates(["nombre"])
    n = numbers.select("jugador", "dorsal").distinct()
    return n.join(p, n.jugador == p.nombre, "inner").select("equipo", "dorsal", "jugador")


def nth_free_number(
    requests: DataFrame, held: DataFrame, k: str, out: str, start: int = OVERFLOW_START, single_bucket: bool = False
) -> DataFrame:
    """Add ``out`` = the ``k``-th number from ``start`` upward that the request's
    team (``equipo``) does not hold.  ``held`` has ``(equipo, dorsal)``.

    ``single_bucket`` is for callers that have proven requests and held numbers
    together fit one bucket (see ``running_total``)."""
    high = held.filter(F.col("dorsal") >= start).select("equipo", "dorsal").distinct()
    high = high.withColumn("_bucket", value_bucket(F.col("dorsal")))
    ranked = running_total(high, ["equipo"], [F.col("dorsal")], F.lit(1), "_i", single_bucket=single_bucket)
    # free numbers from ``start`` below each held number
    gaps = ranked.select("equipo", (F.col("dorsal") - F.lit(start - 1) - F.col("_i")).alias("_v"))
    gaps = gaps.groupBy("equipo", "_v").agg(F.count(F.lit(1)).alias("_gap_w"))
    gaps = gaps.withColumn("_kind", F.lit(0))
    asks = requests.withColumn("_v", F.col(k) - 1).withColumn("_kind", F.lit(1)).withColumn("_gap_w", F.lit(0).cast("long"))
    both = asks.unionByName(gaps, allowMissingColumns=True).withColumn("_bucket", value_bucket(F.col("_v")))
    counted = running_total(
        both, ["equipo"], [F.col("_v"), F.col("_kind")], F.col("_gap_w"), "_below", single_bucket=single_bucket
    )
    found = counted.filter(F.col("_kind") == 1)
    found = found.withColumn(out, (F.lit(start - 1) + F.col(k) + F.col("_below")).cast("int"))
    return found.drop("_v", "_kind", "_gap_w", "_below", "_bucket")


def next_free_numbers(players: DataFrame, numbers: DataFrame, n: int = 3, start: int = OVERFLOW_START) -> DataFrame:
    """The ``n`` lowest unused numbers from ``start`` for every stored team:
    ``(equipo, k, dorsal)``.  Gaps are filled first; there is no upper limit."""
    teams = players.select("equipo").distinct()
    asks = teams.select("equipo", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    held = team_numbers(players, numbers)
    return nth_free_number(asks, held, "k", "dorsal", start).select("equipo", "k", "dorsal")


def class_slots(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Per (team, preferred number): the free numbers of [pref, alt] in order,
    as ``_slot1`` and ``_slot2`` (NULL when there is none)."""
    classes = rows.groupBy("equipo", "pref").agg(F.max("alt").alias("_alt"))
    taken = held.select("equipo", "dorsal").distinct().withColumn("_taken", F.lit(True))
    p_taken = taken.select("equipo", F.col("dorsal").alias("pref"), F.col("_taken").alias("_p_taken"))
    a_taken = taken.select("equipo", F.col("dorsal").alias("_alt"), F.col("_taken").alias("_a_taken"))
    c = classes.join(p_taken, ["equipo", "pref"], "left").join(a_taken, ["equipo", "_alt"], "left")
    p_free = F.col("_p_taken").isNull()
    a_free = F.col("_alt").isNotNull() & F.col("_a_taken").isNull()
    slot1 = F.when(p_free, F.col("pref")).when(a_free, F.col("_alt"))
    slot2 = F.when(p_free & a_free, F.col("_alt"))
    return c.select("equipo", "pref", slot1.alias("_slot1"), slot2.alias("_slot2"))


def allocate(
    rows: DataFrame,
    held: DataFrame,
    seq: str,
    splits: list[float],
    probes: DataFrame | None = None,
    start: int = OVERFLOW_START,
) -> tuple[DataFrame, DataFrame | None]:
    """Give each of ``rows`` (``seq``, ``equipo``, ``pref``, ``alt``; one row per
    player, teams not NULL) a ``dorsal`` on top of ``held`` (``equipo, dorsal``).

    ``probes`` (``seq``, ``equipo``) are rows that take no number but need the
    overflow number the team would offer at their arrival; they come back with
    ``_offer_overflow``.

    ``splits`` are the arrival bucket bounds of the whole load.  With none, the
    load fits one bucket and the arrival totals are single windows; the search
    from ``start`` is too when the held numbers fit one bucket as well.  With
    several, the rows are checkpointed first, since each bucketed total reads
    its input twice.
    """
    single = not splits
    held_fits = single and held.limit(ROWS_PER_BUCKET + 1).count() <= ROWS_PER_BUCKET
    rows = with_arrival_bucket(rows, seq, splits)
    if not single:
        rows = materialize(rows)
    slots = class_slots(rows, held)
    ranked = running_total(rows, ["equipo", "pref"], [F.col(seq)], F.lit(1), "_r", carry=slots, single_bucket=single)
    low = F.when(F.col("_r") == 1, F.col("_slot1")).when(F.col("_r") == 2, F.col("_slot2"))
    ranked = ranked.withColumn("_low", low.cast("int")).drop("_r", "_slot1", "_slot2")
    ranked = ranked.withColumn("_probe", F.lit(False))
    both = ranked
    if probes is not None:
        p = with_arrival_bucket(probes, seq, splits).withColumn("_probe", F.lit(True))
        both = ranked.unionByName(p, allowMissingColumns=True)
    weight = (~F.col("_probe") & F.col("_low").isNull()).cast("int")
    counted = materialize(running_total(both, ["equipo"], [F.col(seq)], weight, "_k", single_bucket=single).drop("_bucket"))
    settled = counted.filter(~F.col("_probe") & F.col("_low").isNotNull())
    asks = counted.filter(F.col("_probe") | F.col("_low").isNull())
    asks = asks.withColumn("_kk", F.when(F.col("_probe"), F.col("_k") + 1).otherwise(F.col("_k")))
    answered = nth_free_number(asks, held, "_kk", "_free", start, single_bucket=held_fits).drop("_kk")
    numbered = settled.withColumn("dorsal", F.col("_low")).unionByName(
        answered.filter(~F.col("_probe")).withColumn("dorsal", F.col("_free")), allowMissingColumns=True
    )
    numbered = numbered.drop("_low", "_k", "_free", "_probe")
    offered = None
    if probes is not None:
        offered = answered.filter(F.col("_probe")).withColumnRenamed("_free", "_offer_overflow")
        offered = offered.select(*probes.columns, "_offer_overflow")
    return numbered, offered


def offers_in_one_pass(arrivals: DataFrame, holders: DataFrame, seq: str, start: int = OVERFLOW_START) -> DataFrame:
    """Add ``_offer`` to ``arrivals``: the number an accepted row gets, or the one a
    repeat would be offered at its arrival (``_status``).

    For callers that have proven that arrivals and ``holders`` (``equipo, dorsal,
    jugador``) fit one bucket.  Both are dealt out by team once, and every total of
    the rule is a window over that one shuffle."""
    held = holders.select("equipo", "dorsal", F.col("jugador").alias("nombre"), F.lit(1).alias("_held"))
    rows = arrivals.withColumn("_held", F.lit(0)).unionByName(held, allowMissingColumns=True).repartition("equipo")
    new = F.coalesce((F.col("_status") == ACCEPTED).cast("int"), F.lit(0))
    rows = rows.withColumns({"_new": new, "_p": F.coalesce("dorsal", "pref"), "_a": F.coalesce("dorsal", "alt")})
    team = lambda *more: Window.partitionBy("equipo", *more)
    upto = lambda window, *order: window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # windows in the same order share one sort; a name's own rows are those that sort alike
    by_name = lambda number: team(number).orderBy("nombre")
    everyone = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = lambda window: window.rangeBetween(Window.currentRow, Window.currentRow)
    rows = rows.withColumns(
        {
            "_p_held": F.sum("_held").over(everyone(by_name("_p"))),
            "_p_own": F.max("_held").over(own(by_name("_p"))),
            "_a_held": F.sum("_held").over(everyone(by_name("_a"))),
            "_a_own": F.max("_held").over(own(by_name("_a"))),
            # a number held twice counts once
            "_high": ((F.col("_held") == 1) & (F.col("dorsal") >= start) & (F.row_number().over(by_name("_p")) == 1)).cast("int"),
        }
    )
    rows = rows.withColumn("_r", F.sum("_new").over(upto(team("pref"), seq)))
    p_free, a_free = F.col("_p_held") == 0, F.col("alt").isNotNull() & (F.col("_a_held") == 0)
    second = F.when(F.col("_r") == 2, F.when(p_free & a_free, F.col("alt")))
    low = F.when(F.col("_r") == 1, F.when(p_free, F.col("pref")).when(a_free, F.col("alt"))).otherwise(second)
    rows = rows.withColumn("_low", F.when(F.col("_new") == 1, low))
    taken = lambda number: F.min(F.when(F.col("_low") == F.col(number), F.struct(seq, "nombre"))).over(everyone(team("pref").orderBy(seq)))
    over = ((F.col("_new") == 1) & F.col("_low").isNull()).cast("int")
    rows = rows.withColumns({"_p_given": taken("pref"), "_a_given": taken("alt")})
    rows = rows.withColumns(
        {
            "_k": F.sum(over).over(upto(team(), seq)) + F.when(F.col("_new") == 1, 0).otherwise(1),
            "_i": F.sum("_high").over(upto(team(), "dorsal")),
        }
    )
    # the k-th free number lies above all held ones with fewer than k free numbers below them
    below = F.when(F.col("_held") == 1, F.col("dorsal") - F.lit(start - 1) - F.col("_i")).otherwise(F.col("_k") - 1)
    rows = rows.withColumn("_v", below)
    free = F.lit(start - 1) + F.col("_k") + F.sum("_high").over(upto(team(), "_v", F.desc("_held")))

    def blocked(tag: str):
        earlier = (F.col(f"_{tag}_given.{seq}") < F.col(seq)) & (F.col(f"_{tag}_given.nombre") != F.col("nombre"))
        return (F.col(f"_{tag}_held") > F.col(f"_{tag}_own")) | F.coalesce(earlier, F.lit(False))

    repeat = F.when(~blocked("p"), F.col("pref")).when(F.col("alt").isNotNull() & ~blocked("a"), F.col("alt"))
    offer = F.coalesce(F.when(F.col("_new") == 1, F.col("_low")).otherwise(repeat), F.col("_free")).cast("int")
    offer = F.when(F.col("_status").isin(ACCEPTED, REPEAT), offer)
    return rows.withColumn("_free", free).filter("_held = 0").select(*arrivals.columns, offer.alias("_offer"))


def first_arrivals(df: DataFrame, seq: str) -> DataFrame:
    """Of rows sharing a ``nombre``, keep the one with the lowest ``seq``."""
    first = df.groupBy("nombre").agg(F.min(seq).alias("_first"))
    return df.join(first, "nombre").filter(F.col(seq) == F.col("_first")).drop("_first")


def conflicting_requests(feed: DataFrame, rules: DataFrame, players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Feed rows whose preferred number is already held in their team by a
    different stored player, one row per such holder."""
    from plantilla.operators.validate import classify_position

    req = classify_position(feed, rules).filter(
        F.col("nombre").isNotNull() & F.col("equipo").isNotNull() & F.col("pref").isNotNull()
    )
    req = req.select("arrival_id", "nombre", "equipo", F.col("pref").alias("dorsal"))
    holders = team_numbers(players, numbers).withColumnRenamed("jugador", "holder")
    joined = req.join(holders, ["equipo", "dorsal"], "inner").filter(F.col("holder") != F.col("nombre"))
    return joined.select("arrival_id", "nombre", "equipo", "dorsal", "holder")
