"""A hand-sized lake: seven customers, ten phone readings, eight device readings.

All names, emails and serials are made up for the tests. Customers: a consents;
b has 0; c has no consent; d has an explicit null; e consents but has no
readings; f consents and has two versions; g consents, then withdraws.
"""

from sensorlake.schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, STEP_TRAINER_COLUMNS, ddl


def _customer(email, serial, last, consent):
    row = {n: None for n, _ in CUSTOMER_COLUMNS}
    row.update(email=email, serialnumber=serial, lastupdatedate=last, sharewithresearchasofdate=consent)
    return tuple(row[n] for n, _ in CUSTOMER_COLUMNS)


CUSTOMERS = [
    _customer("a@example.com", "S1", 1, 1000),
    _customer("b@example.com", "S2", 1, 0),
    _customer("c@example.com", "S3", 1, None),
    _customer("d@example.com", "S4", 1, None),
    _customer("e@example.com", "S5", 1, 1000),
    _customer("f@example.com", "S6", 1, 2500),
    _customer("f@example.com", "S6", 2, 2500),
    _customer("g@example.com", "S7", 1, 1000),
    _customer("g@example.com", "S7", 2, 0),
]

ACCEL = [
    ("a@example.com", 1000, 1.0, 0.0, 0.0),
    ("a@example.com", 2000, 0.0, 1.0, 0.0),
    ("a@example.com", 2000, 0.0, 1.0, 0.0),
    ("b@example.com", 2000, 9.0, 9.0, 9.0),
    ("d@example.com", 4000, 8.0, 8.0, 8.0),
    ("f@example.com", 2000, 0.0, 0.0, 1.0),
    ("f@example.com", 3000, 0.5, 0.5, 0.5),
    ("g@example.com", 5000, 2.0, 0.0, 0.0),
    ("z@example.com", 1000, 7.0, 7.0, 7.0),
    (None, 1000, 6.0, 6.0, 6.0),
]

STEP = [
    (1000, "S1", 10),
    (2000, "S1", 20),
    (2250, "S1", 25),
    (2000, "S2", 30),
    (1000, "S5", 40),
    (3000, "S6", 50),
    (5000, "S7", 60),
    (1000, "S9", 70),
]


def frames(spark):
    return (
        spark.createDataFrame(CUSTOMERS, ddl(CUSTOMER_COLUMNS)),
        spark.createDataFrame(ACCEL, ddl(ACCELEROMETER_COLUMNS)),
        spark.createDataFrame(STEP, ddl(STEP_TRAINER_COLUMNS)),
    )


def write_folder(spark, folder):
    """Save the fixture as ``<folder>/<table>.parquet`` like a landing folder."""
    cl, al, sl = frames(spark)
    cl.write.parquet(f"{folder}/customer_landing.parquet")
    al.write.parquet(f"{folder}/accelerometer_landing.parquet")
    sl.write.parquet(f"{folder}/step_trainer_landing.parquet")
    return folder
