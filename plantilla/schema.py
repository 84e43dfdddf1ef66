"""Column names, types and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a signing record, in file order.
RECORD_FIELDS = [
    "nombre",
    "posicion",
    "edad",
    "altura",
    "pie",
    "fichado",
    "equipo_anterior",
    "valor",
    "equipo",
]

PLAYER_FIELDS = RECORD_FIELDS

# Longest text each stored column accepts, in characters after trailing blanks.
TEXT_LIMITS = {
    "nombre": 50,
    "posicion": 20,
    "pie": 15,
    "equipo_anterior": 50,
    "equipo": 50,
}

# Market values and heights must stay below this in absolute value.
DECIMAL_BOUND = 100000000

DECIMAL = T.DecimalType(10, 2)

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("nombre", T.StringType()),
        T.StructField("posicion", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("altura", DECIMAL),
        T.StructField("pie", T.StringType()),
        T.StructField("fichado", T.DateType()),
        T.StructField("equipo_anterior", T.StringType()),
        T.StructField("valor", DECIMAL),
        T.StructField("equipo", T.StringType()),
    ]
)

RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_FIELDS])

# The stored squad: one row per player and shirt number (NULL when none).
STORE_SCHEMA = T.StructType(
    list(PLAYER_SCHEMA.fields)
    + [T.StructField("dorsal", T.IntegerType()), T.StructField("batch_id", T.LongType())]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("pref", T.IntegerType()),
        T.StructField("alt", T.IntegerType()),
    ]
)

# Position labels with their preferred and alternate shirt numbers; labels
# match ignoring case.  These are the project's standard football rules.
DEFAULT_RULES = [
    ("Portero", 1, 12),
    ("Defensa", 2, 6),
    ("Defensa central", 2, 6),
    ("Lateral izquierdo", 3, None),
    ("Lateral derecho", 4, None),
    ("Pivote", 5, None),
    ("Mediocentro", 8, None),
    ("Centrocampista", 8, None),
    ("Interior derecho", 8, None),
    ("Interior izquierdo", 8, None),
    ("Mediocentro ofensivo", 10, None),
    ("Mediapunta", 10, None),
    ("Extremo derecho", 7, 11),
    ("Extremo izquierdo", 7, 11),
    ("Delantero", 9, None),
    ("Delantero centro", 9, None),
]

# First number handed out once a position's own numbers are taken.
OVERFLOW_START = 13

# Rejection reasons, in the order they are tested.
MALFORMED = "malformed"
NON_POSITIVE = "non_positive"
UNKNOWN_POSITION = "unknown_position"
NULL_NAME = "null_name"
REPEAT_SAME_NUMBER = "repeat_same_number"
NULL_TEAM = "null_team"
REPEAT_OTHER_NUMBER = "repeat_other_number"

REASONS = [
    MALFORMED,
    NON_POSITIVE,
    UNKNOWN_POSITION,
    NULL_NAME,
    REPEAT_SAME_NUMBER,
    NULL_TEAM,
    REPEAT_OTHER_NUMBER,
]

# Reasons that abort a whole load unless rows are quarantined.
FATAL_REASONS = [MALFORMED, NULL_TEAM, REPEAT_OTHER_NUMBER]

LOAD_RESULT_COLUMNS = ["arrival_id", "nombre", "equipo", "dorsal", "reason", "fatal"]
