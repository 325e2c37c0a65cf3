"""Everything held about each person, for people who ask for their own data.

A person is an email of the customer table. Phone readings are theirs by that email, device
readings by the serials of their customer records, unless somebody else's record has the
serial too: such readings go to nobody and are set aside for a decision by hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import SOURCE_EVENT_TIME
from sensorlake.sources import tables
from sensorlake.workspace import fresh_dir

PERSON = "person"
PARTS = 16


def part_of(person: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(person), F.lit(parts)).cast("int")


def save_by_person(rows: DataFrame, time: str, path: str, parts: int) -> None:
    """Save ``rows`` in ``parts`` folders, sorted by person, so that one person's rows are found without reading all.

    Ranges are cut by person and time: the rows of a person with very many go to several files.
    """
    rows = rows.withColumn("part", part_of(F.col(PERSON), parts))
    ranges = rows.repartitionByRange("part", PERSON, time).sortWithinPartitions("part", PERSON, time)
    ranges.write.mode("overwrite").partitionBy("part").parquet(path)


def rows_of_person(spark: SparkSession, out: str, table: str, email: str, parts: int = PARTS) -> DataFrame:
    """The saved rows of one person in one landing table; reads only the part that holds them."""
    wanted = part_of(F.lit(email), parts)
    return spark.read.parquet(f"{out}/people/{table}").where((F.col("part") == wanted) & (F.col(PERSON) == email)).drop("part", PERSON)


def export_people(customers: DataFrame, accel: DataFrame, step: DataFrame, out: str, parts: int = PARTS) -> DataFrame:
    """Save all rows of all people below ``out``; return their numbers and time spans per person and table.

    ``<out>/people/<table>`` holds whole rows with their ``person``; ``<out>/set_aside`` the device
    readings that can't be given to one person. Repeated rows are kept. Emails and serials must be
    equal exactly; nulls match nobody. A person without rows in a table has a count of 0 there.
    """
    spark = customers.sparkSession
    people = customers.where("email is not null").select(F.col("email").alias(PERSON)).distinct()
    holders = customers.where("serialnumber is not null and email is not null").groupBy(F.col("serialnumber").alias("held")).agg(
        F.min("email").alias("first"), F.max("email").alias("last")
    )
    owners = holders.where(F.col("first") == F.col("last")).select("held", F.col("first").alias(PERSON))
    theirs = {
        "customer": customers.where("email is not null").withColumn(PERSON, F.col("email")),
        "accelerometer": accel.join(people, accel["user"] == people[PERSON]),
        "step_trainer": step.join(owners, step["serialnumber"] == owners["held"]).drop("held"),
    }
    step.join(owners, step["serialnumber"] == owners["held"], "left_anti").write.mode("overwrite").parquet(f"{out}/set_aside")
    counts = []
    for source, rows in theirs.items():
        time, table = SOURCE_EVENT_TIME[source], f"{source}_landing"
        save_by_person(rows, time, f"{out}/people/{table}", parts)
        saved_rows = spark.read.schema(rows.schema).parquet(f"{out}/people/{table}")
        counts.append(
            saved_rows.groupBy(PERSON).agg(F.count(F.lit(1)).alias("n_rows"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
            .withColumn("table_name", F.lit(table))
        )
    every = people.select(PERSON, F.explode(F.array(*[F.lit(f"{source}_landing") for source in theirs])).alias("table_name"))
    return every.join(reduce(DataFrame.unionByName, counts), [PERSON, "table_name"], "left").select(
        F.col(PERSON).alias("email"), "table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "first_time", "last_time"
    )


def subject_access_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_people(
        tables.customer_landing(spark, folder), tables.accelerometer_landing(spark, folder),
        tables.step_trainer_landing(spark, folder), fresh_dir(spark, "subject-access"),
    )
