"""Declared schemas of the stored tables and of the incoming batches.

Nothing is declared NOT NULL in the source system, so every field is nullable.
Timestamps are wall-clock times without a time zone (TIMESTAMP_NTZ), which keeps
calendar days independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

STUDENTS = T.StructType(
    [
        T.StructField("studentid", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

FOODS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("served_at", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("inventory", T.IntegerType()),
    ]
)

RESERVATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("studentid", T.LongType()),
        T.StructField("foodid", T.LongType()),
        T.StructField("reserved_at", T.TimestampNTZType()),
    ]
)

TRANSFERS = T.StructType(
    [
        T.StructField("srcreservationid", T.LongType()),
        T.StructField("dstreservationid", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

STORED = {
    "students": STUDENTS,
    "foods": FOODS,
    "reservations": RESERVATIONS,
    "transfers": TRANSFERS,
}


def with_seq(schema: T.StructType) -> T.StructType:
    """An incoming batch: the stored schema with the arrival order ``seq`` first."""
    return T.StructType([T.StructField("seq", T.LongType())] + list(schema.fields))


STUDENT_SIGNUPS = with_seq(STUDENTS)
FOOD_OFFERS = with_seq(FOODS)
RESERVATION_REQUESTS = with_seq(RESERVATIONS)
TRANSFER_REQUESTS = with_seq(TRANSFERS)

INCOMING = {
    "student_signups": STUDENT_SIGNUPS,
    "food_offers": FOOD_OFFERS,
    "reservation_requests": RESERVATION_REQUESTS,
    "transfer_requests": TRANSFER_REQUESTS,
}

# The stored table that each incoming batch is appended to.
TARGET_OF = {
    "student_signups": "students",
    "food_offers": "foods",
    "reservation_requests": "reservations",
    "transfer_requests": "transfers",
}

ALL = {**STORED, **INCOMING}


def verdict_schema(schema: T.StructType) -> T.StructType:
    """An incoming batch plus the ``violation`` and ``message`` of its verdict."""
    return T.StructType(
        list(schema.fields)
        + [
            T.StructField("violation", T.StringType()),
            T.StructField("message", T.StringType()),
        ]
    )
