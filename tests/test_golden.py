"""Hand-worked cases of allocation, rejection, report and audits."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import TWO_SQUADS, empty_squad, records, rules
from plantilla.operators import audit, report
from plantilla.operators.evaluate import evaluate_load
from plantilla.operators.validate import coerce_types
from plantilla.sources import tables


def load(spark, text, players=None, numbers=None, first_id=1):
    if players is None:
        players, numbers = empty_squad(spark)
    typed = coerce_types(records(spark, text, first_id))
    return evaluate_load(typed, rules(spark), players, numbers)


def squad_after(spark, text):
    """Stored players and numbers after loading ``text`` onto an empty squad."""
    typed = coerce_types(records(spark, text))
    out = load(spark, text)
    acc = out.filter(F.col("reason").isNull()).select("arrival_id", "dorsal")
    rows = typed.join(acc, "arrival_id").withColumn("batch_id", F.lit(1).cast("long"))
    players = rows.drop("dorsal", "arrival_id", "malformed", "batch_no")
    numbers = rows.select(F.col("nombre").alias("jugador"), "dorsal")
    return players, numbers


def by_name(df):
    return {r["nombre"]: (r["dorsal"], r["reason"]) for r in df.collect()}


def test_two_squads_allocation(spark):
    got = by_name(load(spark, TWO_SQUADS))
    expected = {
        "n1": 1, "n2": 12, "n3": 13, "n4": 2, "n5": 6, "n6": 7, "n7": 11, "n8": 5, "n9": 14,
        "s1": 1, "s3": 9, "s5": 2, "s6": 10,
    }
    for name, number in expected.items():
        assert got[name] == (number, None), name
    assert got["s2"] == (None, "non_positive")
    assert got["s4"] == (None, "unknown_position")


def test_two_squads_report(spark):
    players, numbers = squad_after(spark, TWO_SQUADS)
    rows = report.player_analysis(players, numbers, dt.date(2022, 1, 1)).collect()
    got = {(r.seccion, r.variable, r.fecha): (r.qty, r.prom_edad, r.prom_altura, r.valor_maximo, r.linea) for r in rows}
    D = Decimal
    expected = {
        (1, "ambidiestro", "2022-04"): (1, D("26.0"), D("1.78"), 1500000, 1),
        (1, "derecho", "2022-01"): (3, D("29.3"), D("1.89"), 3000000, 1),
        (1, "derecho", "2022-02"): (1, D("28.0"), D("1.80"), 2000001, 2),
        (1, "izquierdo", "2022-02"): (1, D("23.0"), D("1.79"), 300000, 1),
        (1, "izquierdo", "2022-03"): (1, D("21.0"), D("1.70"), 750000, 2),
        (2, "Sur", "2022-01-02"): (2, D("29.5"), D("1.86"), 3000000, 1),
        (2, "Norte", "2022-01-01"): (7, D("24.0"), D("1.80"), 2000001, 2),
        (3, "1", "2022-01-02"): (1, D("33.0"), D("1.93"), 3000000, 1),
        (3, "2", "2022-02-10"): (2, D("27.5"), D("1.82"), 2000001, 2),
        (3, "9", "2022-04-05"): (1, D("26.0"), D("1.78"), 1500000, 3),
        (3, "11", "2022-03-06"): (1, D("22.0"), D("1.75"), 800000, 4),
        (3, "7", "2022-03-05"): (1, D("21.0"), D("1.70"), 750000, 5),
        (3, "12", "2022-01-15"): (1, D("25.0"), D("1.85"), 500000, 6),
        (3, "6", "2022-02-20"): (1, D("23.0"), D("1.79"), 300000, 7),
    }
    assert got == expected


def test_two_squads_text(spark):
    players, numbers = squad_after(spark, TWO_SQUADS)
    day = dt.date(2022, 1, 1)
    lines = report.report_lines(report.player_analysis(players, numbers, day), report.count_signed_since(players, day))
    text = [r.text for r in lines.orderBy("line_no").collect()]
    assert len(text) == 23
    assert text[0] == "-" * 104 and text[1] == "-" * 35 + "ANALISIS DE JUGADORES Y EQUIPOS" + "-" * 38
    assert text[6] == "Pie: ambidiestro                2022-04        1         26.0           1.78          1500000         1        "
    assert text[12] == "Sur                             2022-01-02     2         29.5           1.86          3000000         1        "
    assert text[15] == "Dorsal: 1                       2022-01-02     1         33.0           1.93          3000000         1        "
    assert all(len(t) == 111 for t in text[6:11])


@pytest.mark.parametrize("day, count", [(dt.date(2022, 4, 7), 9), (dt.date(2023, 1, 1), 0)])
def test_report_gate(spark, day, count):
    players, numbers = squad_after(spark, TWO_SQUADS)
    lines = report.report_lines(report.player_analysis(players, numbers, day), report.count_signed_since(players, day))
    assert lines.count() == count


def test_series_equals_one_report_a_day(spark):
    players, numbers = squad_after(spark, TWO_SQUADS)
    days = [dt.date(2021, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 4, 5), dt.date(2023, 1, 1)]
    found = report.player_analysis_series(players, numbers, days)
    want = [(day, *row) for day in days for row in report.player_analysis(players, numbers, day).collect()]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))
    assert {day for day, *_ in want} == set(days[:3])


def test_null_day_is_refused(spark):
    players, numbers = empty_squad(spark)
    with pytest.raises(ValueError):
        report.player_analysis(players, numbers, None)


def test_incremental_load_reuses_gaps(spark):
    players, numbers = squad_after(spark, TWO_SQUADS)
    players = players.filter(~F.col("nombre").isin("n1", "n3"))
    numbers = numbers.filter(~F.col("jugador").isin("n1", "n3"))
    new = "\n".join([
        "x1;Portero;25;1.80;derecho;01/01/2023;;100;Norte",
        "x2;Portero;25;1.80;derecho;01/01/2023;;100;Norte",
        "x3;Pivote;25;1.80;derecho;01/01/2023;;100;Norte",
        "x4;Portero;25;1.80;derecho;01/01/2023;;100;Sur",
        "x5;Mediocentro;25;1.80;derecho;01/01/2023;;100;Oeste",
    ])
    got = by_name(load(spark, new, players, numbers, first_id=100))
    assert {k: v[0] for k, v in got.items()} == {"x1": 1, "x2": 13, "x3": 15, "x4": 12, "x5": 8}


VALID = ["b", "Portero", "25", "1.80", "derecho", "01/01/2023", "", "100", "Este"]


def one_row(**changes):
    fields = dict(zip(["nombre", "posicion", "edad", "altura", "pie", "fichado", "equipo_anterior", "valor", "equipo"], VALID))
    fields.update(changes)
    return ";".join("" if v is None else v for v in fields.values())


@pytest.mark.parametrize(
    "line, reason",
    [
        (one_row(fichado="31/02/2022"), "malformed"),
        (one_row(edad="25.5"), "malformed"),
        (one_row(altura="1,85"), "malformed"),
        (one_row(valor="100000000"), "malformed"),
        (one_row(nombre="a" * 51), "malformed"),
        (one_row(valor="0.004"), "non_positive"),
        (one_row(edad="-1", valor=None, posicion="Utilero"), "non_positive"),
        (one_row(posicion=None), "unknown_position"),
        (one_row(posicion="Portero "), "unknown_position"),
        (one_row(nombre=None), "null_name"),
        (one_row(nombre=None, equipo=None), "null_name"),
        ("n1;Portero;30;1.90;derecho;01/01/2022;Sur;1000000;Norte", "repeat_same_number"),
        ("n2;PORTERO;25;1.85;derecho;15/01/2022;;500000;Norte", "repeat_same_number"),
        (one_row(nombre="nuevo", equipo=None), "null_team"),
        ("n3;Portero;20;1.88;izquierdo;03/02/2022;;;Norte", "repeat_other_number"),
        ("n1;Portero;30;1.90;derecho;01/01/2022;Sur;1000000;Sur", "repeat_other_number"),
        ("s2;Delantero;24;1.77;derecho;04/04/2022;;5;Sur", None),
        (one_row(edad=None, altura=None, valor=None), None),
    ],
)
def test_bad_and_borderline_rows(spark, line, reason):
    text = TWO_SQUADS + "\n" + line
    got = load(spark, text).filter(F.col("arrival_id") == 16).collect()[0]
    assert got["reason"] == reason
    assert got["fatal"] == (reason in ("malformed", "null_team", "repeat_other_number"))
    if line.startswith("s2;"):
        assert got["dorsal"] == 13


def test_audits(spark):
    players, numbers = squad_after(spark, TWO_SQUADS)
    assert audit.repeated_assignments(players, numbers).count() == 0
    assert audit.shared_numbers(players, numbers).count() == 0
    moved = players.withColumn("equipo", F.when(F.col("nombre") == "s1", "Norte").otherwise(F.col("equipo")))
    assert audit.repeated_assignments(moved, numbers).count() == 0
    shared = {(r.dorsal, r.nombre, r.equipo) for r in audit.shared_numbers(moved, numbers).collect()}
    assert shared == {(1, "n1", "Norte"), (1, "s1", "Norte")}
    doubled = numbers.unionByName(numbers.filter(F.col("jugador") == "n4"))
    rep = [tuple(r) for r in audit.repeated_assignments(players, doubled).collect()]
    assert rep == [("Norte", "n4", 2, 2)]
    assert audit.shared_numbers(players, doubled).count() == 0


def test_foot_and_team_profiles_come_from_one_scan(spark, data_root):
    players, _ = tables.squad(spark, f"{data_root}/sf0.01")
    profiles = report._profiles(players, [dt.date(2022, 1, 1)], report.BY_FOOT, report.BY_TEAM)
    assert {r["_by"] for r in profiles.select("_by").distinct().collect()} == {0, 1}
    assert profiles._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
