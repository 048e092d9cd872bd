"""Small hand-built raw tables with every kind of dirt the cleaning must meet.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from churnlens.schemas import CUSTOMER_UPDATES, CUSTOMERS_RAW, TRANSACTIONS_RAW

NAN = float("nan")

CUSTOMER_ROWS = [
    ("C01", "18", "M", "Pune", "2021-01-01", "Free", 0),
    ("C02", "24", "F", "Delhi", "2023-01-01", "Pro", 1),
    ("C03", " 25", "UNKNOWN", None, "2022-02-28", None, 0),
    ("C04", "44.0", None, "Pune", "2021-06-15", "Pro", 1),
    ("C05", "55", "F", "Delhi", "2022-12-31", "Basic", 0),
    ("C06", "90", "M", "Pune", "2021-12-31", "Basic", 0),
    ("C07", None, "M", "Delhi", "2022-01-01", "Free", 1),
    ("C08", "n/a", "F", None, "2022-07-01", "Enterprise", 0),
    ("C09", "17", "M", "Pune", "2022-01-01", "Free", 1),
    ("C10", "91", "F", "Pune", "2022-01-01", "Pro", 0),
    ("C11", "-5", "M", "Delhi", "2022-01-01", "Basic", 1),
    ("C12", "200", "F", "Delhi", "2022-01-01", "Free", 0),
    ("C13", "4O", "m", "Pune", "2022-03-01", "Free", 0),
    ("C14", "", " F", "Pune", "2022-03-01", "Basic", 1),
]


def _ts(day: str, hour: int) -> datetime:
    return datetime.fromisoformat(day).replace(hour=hour)


TRANSACTION_ROWS = [
    ("T01", "C01", "2022-01-31", 10.00, "Subscription", "Web", 1, _ts("2022-01-31", 9)),
    ("T02", "C01", "2022-02-01", 20.00, "Addon", "Mobile", 2, _ts("2022-02-01", 9)),
    ("T03", "C02", "2022-03-31", 30.00, None, "API", 3, _ts("2022-03-31", 9)),
    ("T04", "C03", "2022-04-01", 30.01, "Refund", "Web", 4, _ts("2022-04-01", 9)),
    ("T05", "C04", "2022-12-31", 40.00, "One-time", "Offline", 5, _ts("2022-12-31", 9)),
    ("T06", "C11", "2023-01-01", 50.00, "Addon", "Web", 6, _ts("2023-01-01", 9)),
    ("T07", "C05", "2022-01-15", None, "Addon", "Web", 7, _ts("2022-01-15", 9)),
    ("T08", "C02", "2022-01-20", -50.00, "Addon", "Web", 8, _ts("2022-01-20", 9)),
    ("T09", "C04", "2022-02-10", 999999.00, "One-time", "API", 9, _ts("2022-02-10", 9)),
    ("T10", "C07", "2022-02-11", 0.00, "Subscription", "Mobile", 10, _ts("2022-02-11", 9)),
    ("T11", "C99", "2022-03-01", 60.00, "One-time", "Web", 11, _ts("2022-03-01", 9)),
    # A later copy with a different amount, and an exact re-send.
    ("T01", "C01", "2022-01-31", 15.00, "Subscription", "Web", 12, _ts("2022-02-05", 9)),
    ("T02", "C01", "2022-02-01", 20.00, "Addon", "Mobile", 13, _ts("2022-02-06", 9)),
    # NaN amount, missing product type, and its exact replay (same ingest_seq).
    ("T12", "C05", "2022-05-05", NAN, None, "Web", 14, _ts("2022-05-20", 9)),
    ("T12", "C05", "2022-05-05", NAN, None, "Web", 14, _ts("2022-05-20", 9)),
]

UPDATE_ROWS = [
    (1, "C01", datetime(2022, 3, 1, 10), "app", "Pro", None, None, None),
    (2, "C01", datetime(2022, 2, 1, 10), "support", "Basic", "Delhi", None, None),
    (3, "C02", datetime(2022, 6, 1, 10), "billing", None, None, None, 0),
    (4, "C02", datetime(2023, 6, 1, 10), "billing", None, None, None, 1),
    (5, "C77", datetime(2022, 7, 1, 10), "import", "Free", None, "33", None),
    (6, "C03", datetime(2022, 8, 1, 10), "app", None, None, None, None),
    (6, "C03", datetime(2022, 8, 1, 10), "app", None, None, None, None),
    (7, "C01", datetime(2022, 3, 1, 10), "app", "Enterprise", None, None, None),
]


def customers(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS_RAW)


def transactions(spark):
    return spark.createDataFrame(TRANSACTION_ROWS, TRANSACTIONS_RAW)


def updates(spark):
    return spark.createDataFrame(UPDATE_ROWS, CUSTOMER_UPDATES)
