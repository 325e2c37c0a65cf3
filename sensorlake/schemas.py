"""Column names and types of the landing, trusted and curated tables.

All names are lower case. Times are epoch milliseconds in bigint columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Ten customer columns, in table order.
CUSTOMER_COLUMNS = [
    ("serialnumber", "string"),
    ("sharewithpublicasofdate", "bigint"),
    ("birthday", "string"),
    ("registrationdate", "bigint"),
    ("sharewithresearchasofdate", "bigint"),
    ("customername", "string"),
    ("email", "string"),
    ("lastupdatedate", "bigint"),
    ("phone", "string"),
    ("sharewithfriendsasofdate", "bigint"),
]

ACCELEROMETER_COLUMNS = [
    ("user", "string"),
    ("timestamp", "bigint"),
    ("x", "float"),
    ("y", "float"),
    ("z", "float"),
]

STEP_TRAINER_COLUMNS = [
    ("sensorreadingtime", "bigint"),
    ("serialnumber", "string"),
    ("distancefromobject", "int"),
]

TRAINING_COLUMNS = [
    ("sensorreadingtime", "bigint"),
    ("serialnumber", "string"),
    ("distancefromobject", "int"),
    ("timestamp", "bigint"),
    ("x", "float"),
    ("y", "float"),
    ("z", "float"),
]

LANDED_LINE_COLUMNS = [
    ("line_id", "bigint"),
    ("source", "string"),
    ("path", "string"),
    ("line_number", "int"),
    ("landed_at", "timestamp"),
    ("line", "string"),
]

# Columns holding personal data of a customer.
PERSONAL_COLUMNS = ["customername", "email", "phone", "birthday"]

# The research consent column; null or 0 mean no consent.
CONSENT = "sharewithresearchasofdate"

# The customer dates that identify nobody by themselves.
CUSTOMER_DATE_COLUMNS = [
    "registrationdate",
    "lastupdatedate",
    "sharewithresearchasofdate",
    "sharewithpublicasofdate",
    "sharewithfriendsasofdate",
]

SOURCE_COLUMNS = {
    "accelerometer": ACCELEROMETER_COLUMNS,
    "step_trainer": STEP_TRAINER_COLUMNS,
    "customer": CUSTOMER_COLUMNS,
}

# Event-time column of each landed source.
SOURCE_EVENT_TIME = {
    "accelerometer": "timestamp",
    "step_trainer": "sensorreadingtime",
    "customer": "lastupdatedate",
}

LANDING_TABLES = {
    "customer_landing": CUSTOMER_COLUMNS,
    "accelerometer_landing": ACCELEROMETER_COLUMNS,
    "step_trainer_landing": STEP_TRAINER_COLUMNS,
}

# The tables that the zone jobs build, in that order.
BUILT_COLUMNS = {
    "customer_trusted": CUSTOMER_COLUMNS,
    "accelerometer_trusted": ACCELEROMETER_COLUMNS,
    "customer_curated": CUSTOMER_COLUMNS,
    "step_trainer_trusted": STEP_TRAINER_COLUMNS,
    "machine_learning_curated": TRAINING_COLUMNS,
}

ZONE_OF = {
    **{table: "landing" for table in LANDING_TABLES},
    "customer_trusted": "trusted",
    "accelerometer_trusted": "trusted",
    "step_trainer_trusted": "trusted",
    "customer_curated": "curated",
    "machine_learning_curated": "curated",
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``user string, timestamp bigint``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]
