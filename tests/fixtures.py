"""Small invented squads for golden tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantilla.schema import DEFAULT_RULES, RULES_SCHEMA

HEADER = "nombre;posicion;edad;altura;pie;fichado;equipo_anterior;valor;equipo"

# Two invented squads, one record per line in arrival order.
TWO_SQUADS = """\
n1;Portero;30;1.90;derecho;01/01/2022;Sur;1000000;Norte
n2;PORTERO;25;1.85;derecho;15/01/2022;;500000;Norte
n3;Portero;20;1.88;izquierdo;03/02/2022;;;Norte
n4;Defensa central;28;1.80;derecho;10/02/2022;Este;2000000.50;Norte
n5;Defensa;23;1.79;izquierdo;20/02/2022;;300000;Norte
n6;Extremo izquierdo;21;1.70;izquierdo;05/03/2022;;750000;Norte
n7;Extremo derecho;22;1.75;;06/03/2022;;800000;Norte
n8;Pivote;31;1.82;derecho;31/12/2021;;900000;Norte
n9;Pivote;19;;ambidiestro;07/03/2022;;100000;Norte
s1;Portero;33;1.93;derecho;02/01/2022;Norte;3000000;Sur
s2;Delantero;24;1.77;derecho;04/04/2022;;0;Sur
s3;Delantero centro;26;1.78;ambidiestro;05/04/2022;;1500000;Sur
s4;Utilero;40;1.70;derecho;06/04/2022;;1000;Sur
s5;Defensa;27;1.83;derecho;07/04/2022;;;Sur
s6;Mediapunta;29;1.72;izquierdo;;;600000;Sur"""


def records(spark, text: str, first_id: int = 1, batch_no: int = 0):
    """Raw records from ``;``-separated lines; an empty field is NULL."""
    rows = []
    for i, line in enumerate(text.splitlines()):
        fields = [f if f != "" else None for f in line.split(";")]
        rows.append((first_id + i, batch_no, *fields))
    cols = "arrival_id long, batch_no long, " + ", ".join(f"{c} string" for c in HEADER.split(";"))
    return spark.createDataFrame(rows, cols)


def rules(spark):
    return spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)


def empty_squad(spark):
    from plantilla.schema import PLAYER_SCHEMA

    players = spark.createDataFrame([], PLAYER_SCHEMA).withColumn("batch_id", F.lit(0).cast("long"))
    numbers = spark.createDataFrame([], "jugador string, dorsal int")
    return players, numbers
