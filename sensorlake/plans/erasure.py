"""Who was erased from a lake, and who may be in it again.

An erasure saves the serial and email of everyone it removes below the lake's landing
zone. Every later build and refresh leaves their records out until the latest record of
the serial consents and has the same email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents
from sensorlake.operators.dedup import latest_by_key
from sensorlake.schemas import CONSENT
from sensorlake.sources.catalog import exists, matching, read_batches, zone_path

PERSON = ["serialnumber", "email"]
ERASED = "erased_customers"


def allowed_customers(trusted: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of ``trusted`` with the serial and email of a latest customer record that consents."""
    latest = latest_by_key(customers, ["serialnumber"], ["lastupdatedate", CONSENT, "email"])
    return matching(trusted, latest.where(consents(F.col(CONSENT))), PERSON)


def without_erased(trusted: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """``trusted`` without people erased from the lake at ``root``, unless their latest record in ``customers`` consents."""
    path = zone_path(root, "landing", ERASED)
    if not exists(trusted.sparkSession, path):
        return trusted
    erased = read_batches(trusted.sparkSession, path, "serialnumber string, email string")
    back = allowed_customers(matching(trusted, erased, PERSON), customers)
    return matching(trusted, erased, PERSON, "left_anti").unionByName(back)
