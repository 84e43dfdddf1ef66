"""Typing and row-level validation of signing records."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.functions.typing import bounded_text, parse_decimal2, parse_int, parse_signing_date
from plantilla.schema import RECORD_FIELDS, RULES_SCHEMA, TEXT_LIMITS

# Largest rules table that is shipped to every task; beyond it the join shuffles.
RULES_BROADCAST_ROWS = 10000


def coerce_types(raw: DataFrame) -> DataFrame:
    """Type the nine raw text fields of each record.

    Columns other than the record fields pass through.  A field that cannot be
    typed, or text that is too long, becomes NULL and sets ``malformed``.
    """
    parsed = {
        "edad": parse_int(F.col("edad")),
        "altura": parse_decimal2(F.col("altura")),
        "valor": parse_decimal2(F.col("valor")),
        "fichado": parse_signing_date(F.col("fichado")),
    }
    for name, limit in TEXT_LIMITS.items():
        parsed[name] = bounded_text(F.col(name), limit)
    failed = F.lit(False)
    for _, bad in parsed.values():
        failed = failed | bad
    others = [c for c in raw.columns if c not in RECORD_FIELDS and c != "malformed"]
    typed = [parsed[c][0].alias(c) for c in RECORD_FIELDS]
    extra_bad = F.col("malformed") if "malformed" in raw.columns else F.lit(False)
    return raw.select(*others, *typed, (failed | F.coalesce(extra_bad, F.lit(False))).alias("malformed"))


def non_positive(df: DataFrame, cols=("edad", "altura", "valor")):
    """True when any of ``cols`` is zero or negative; NULL values pass."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) <= 0, F.lit(False))
    return cond


def drop_non_positive(typed: DataFrame, cols=("edad", "altura", "valor")) -> DataFrame:
    """Keep rows whose ``cols`` are positive or NULL."""
    return typed.filter(~non_positive(typed, cols))


def small_rules(rules: DataFrame) -> list | None:
    """The rules as rows when the table has at most ``RULES_BROADCAST_ROWS``
    rows (checked with a bounded read), else None."""
    rows = rules.select("label", F.col("pref").cast("int"), F.col("alt").cast("int")).limit(RULES_BROADCAST_ROWS + 1).collect()
    return rows if len(rows) <= RULES_BROADCAST_ROWS else None


def rules_for_join(rules: DataFrame) -> DataFrame:
    """Rules keyed by lower-cased label; a table of proven small size is rebuilt
    from its rows and broadcast, a larger one is joined by shuffle."""
    rows = small_rules(rules)
    if rows is not None:
        rules = rules.sparkSession.createDataFrame([tuple(r) for r in rows], RULES_SCHEMA)
    keyed = rules.select(
        F.lower("label").alias("_label_key"), "label", F.col("pref").cast("int").alias("pref"), F.col("alt").cast("int").alias("alt")
    )
    return F.broadcast(keyed) if rows is not None else keyed


def classify_position(df: DataFrame, rules: DataFrame, position: str = "posicion") -> DataFrame:
    """Add ``label``, ``pref`` and ``alt``: the rule whose label equals the
    position ignoring case only (no trimming).  Unknown or NULL positions get
    NULLs."""
    keyed = rules_for_join(rules)
    joined = df.join(keyed, F.lower(F.col(position)) == F.col("_label_key"), "left")
    return joined.drop("_label_key")


def check_required(df: DataFrame) -> DataFrame:
    """Rows missing a required name or team, with the reason."""
    reason = F.when(F.col("nombre").isNull(), F.lit("null_name")).when(F.col("equipo").isNull(), F.lit("null_team"))
    return df.select("arrival_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def check_position_rules(rules: DataFrame) -> DataFrame:
    """Every (label, problem) that makes a rules table unfit for numbering.

    The closed-form allocation needs unique labels, numbers from 1 to 12, and
    preferred numbers, alternates and overflow numbers that never overlap.
    """
    r = rules.select("label", F.col("pref").cast("int").alias("pref"), F.col("alt").cast("int").alias("alt"))
    r = r.withColumn("_rid", F.monotonically_increasing_id())
    other = r.select(*[F.col(c).alias("o_" + c) for c in r.columns])

    dup = (
        r.join(other, (F.lower("label") == F.lower("o_label")) & (F.col("_rid") != F.col("o__rid")), "left_semi")
        .select("label", F.lit("duplicate_label").alias("problem"))
    )
    bad = r.filter(
        F.col("pref").isNull()
        | (F.col("pref") < 1)
        | (F.col("pref") > 12)
        | (F.col("alt").isNotNull() & ((F.col("alt") < 1) | (F.col("alt") > 12)))
    ).select("label", F.lit("bad_number").alias("problem"))
    alt_pref = r.join(other, F.col("alt") == F.col("o_pref"), "left_semi").select(
        "label", F.lit("alt_equals_pref").alias("problem")
    )
    alt_shared = r.join(
        other, (F.col("alt") == F.col("o_alt")) & ~F.col("pref").eqNullSafe(F.col("o_pref")), "left_semi"
    ).select("label", F.lit("alt_shared").alias("problem"))
    differs = r.join(
        other,
        (F.col("pref") == F.col("o_pref")) & ~F.col("alt").eqNullSafe(F.col("o_alt")) & (F.col("_rid") != F.col("o__rid")),
        "left_semi",
    ).select("label", F.lit("pref_alt_differs").alias("problem"))
    return dup.unionByName(bad).unionByName(alt_pref).unionByName(alt_shared).unionByName(differs).distinct()


def rule_problems(rows) -> list[tuple[str, str]]:
    """``check_position_rules`` on rules already collected as rows, in one pass
    over per-key sets instead of a self-join."""
    labels = Counter(label.lower() for label, _, _ in rows if label is not None)
    prefs = {pref for _, pref, _ in rows}
    prefs_by_alt: dict = defaultdict(set)
    alts_by_pref: dict = defaultdict(set)
    for _, pref, alt in rows:
        prefs_by_alt[alt].add(pref)
        alts_by_pref[pref].add(alt)
    found = set()
    for label, pref, alt in rows:
        if label is not None and labels[label.lower()] > 1:
            found.add((label, "duplicate_label"))
        if pref is None or not 1 <= pref <= 12 or (alt is not None and not 1 <= alt <= 12):
            found.add((label, "bad_number"))
        if alt is not None and alt in prefs:
            found.add((label, "alt_equals_pref"))
        if alt is not None and len(prefs_by_alt[alt]) > 1:
            found.add((label, "alt_shared"))
        if pref is not None and len(alts_by_pref[pref]) > 1:
            found.add((label, "pref_alt_differs"))
    return sorted(found, key=lambda p: (str(p[0]), p[1]))


def require_valid_rules(rules: DataFrame) -> DataFrame:
    """Return ``rules`` unchanged, or raise ``ValueError`` listing its problems."""
    rows = small_rules(rules)
    if rows is not None:
        problems = [{"label": l, "problem": p} for l, p in rule_problems([tuple(r) for r in rows])][:20]
    else:
        problems = check_position_rules(rules).limit(20).collect()
    if problems:
        listed = ", ".join(f"{p['label']}: {p['problem']}" for p in problems)
        raise ValueError(f"position rules unfit for numbering: {listed}")
    return rules


def position_label_audit(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Every position spelling received, its row count and the label it counts as."""
    spellings = feed.groupBy("posicion").agg(F.count(F.lit(1)).alias("rows"))
    labelled = classify_position(spellings, rules)
    return labelled.select("posicion", "rows", "label")
