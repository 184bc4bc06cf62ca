"""Small made-up tables with edge cases: NULL name parts, an unreserved food,
an oversold food, a food served on the next day, unknown students and foods,
repeated and NULL transfer pairs. All names and ids are invented for tests."""

import datetime as dt
from decimal import Decimal

from mealflow import schemas


def ts(text):
    return dt.datetime.fromisoformat(text)


STUDENTS = [
    (1001, "Ada", "Stone"),
    (1002, "Ben", "Reed"),
    (1003, "Cy", None),
    (1004, "Dee", "Park"),
]

FOODS = [
    (1, "Soup", ts("2024-01-15 00:00:00"), Decimal("10.50"), 500),
    (2, "Soup", ts("2024-01-15 23:59:59"), Decimal("12.00"), 600),
    (3, "Rice", ts("2024-01-15 12:00:00"), Decimal("8.25"), 1),
    (4, "Salad", ts("2024-01-15 12:00:00"), Decimal("5.00"), 700),
    (5, "Stew", ts("2024-01-16 00:00:00"), None, None),
]

RESERVATIONS = [
    (1, 1001, 1, ts("2024-01-14 09:00:00")),
    (2, 1001, 3, ts("2024-01-14 09:00:00")),
    (3, 1002, 2, ts("2024-01-14 09:00:00")),
    (4, 1003, 3, ts("2024-01-15 08:00:00")),
    (5, 1003, 5, ts("2024-01-15 09:00:00")),
    (6, 9999, 3, ts("2024-01-14 09:00:00")),
    (7, 9998, 99, ts("2024-01-14 09:00:00")),
]

TRANSFERS = [
    (1, 2, ts("2024-01-14 10:00:00")),
    (3, 4, ts("2024-01-14 11:00:00")),
    (4, 5, ts("2024-01-14 12:00:00")),
    (1, 2, ts("2024-01-14 13:00:00")),
    (None, 1, ts("2024-01-14 14:00:00")),
    (None, 1, ts("2024-01-14 15:00:00")),
    (3, 7, None),
]

STUDENT_SIGNUPS = [
    (1, 1001, "Eve", "Hill", "unique_student"),
    (2, 1005, "Fay", "Lake", None),
    (3, 1005, "Gus", "Moor", "unique_student"),
    (4, None, "Hal", "Nash", None),
    (5, None, "Ivy", "Oaks", None),
]

FOOD_OFFERS = [
    (1, 10, "Pie", ts("2024-01-17 12:00:00"), Decimal("4.00"), 499, "min_inventory"),
    (2, 11, "Pie", ts("2024-01-17 12:00:00"), Decimal("4.00"), 500, None),
    (3, 12, "Tea", ts("2024-01-17 12:00:00"), Decimal("4.00"), None, None),
    (4, 13, "Bun", ts("2024-01-17 12:00:00"), Decimal("4.00"), 900, "food_slot_cap"),
    (5, 14, "Bun", ts("2024-01-17 18:00:00"), Decimal("4.00"), 900, None),
    (6, 15, "Jam", ts("2024-01-15 12:00:00"), Decimal("4.00"), 900, "food_slot_cap"),
    (7, 16, "Jam", ts("2024-01-15 12:00:00"), Decimal("4.00"), 10, "min_inventory"),
    (8, 17, "Egg", None, Decimal("4.00"), 900, None),
]

RESERVATION_REQUESTS = [
    (1, 10, 1001, 1, ts("2024-01-14 09:00:00"), "student_slot_cap"),
    (2, 11, 1001, 1, ts("2024-01-20 09:00:00"), "student_total_cap"),
    (3, 12, 1002, 1, ts("2024-01-20 09:00:00"), None),
    (4, 13, 1002, 1, ts("2024-01-20 09:00:00"), "student_total_cap"),
    (5, 14, 1002, 1, ts("2024-01-20 09:00:00"), "student_total_cap"),
    (6, 15, 1004, 1, None, None),
    (7, 16, 1004, 1, None, None),
    (8, 17, 1004, 1, None, "student_total_cap"),
    (9, 18, None, 1, ts("2024-01-20 09:00:00"), None),
]

TRANSFER_REQUESTS = [
    (1, 3, 4, ts("2024-01-20 09:00:00"), "unique_pair"),
    (2, 4, 3, ts("2024-01-20 09:00:00"), None),
    (3, 4, 3, ts("2024-01-20 10:00:00"), "unique_pair"),
    (4, None, 1, ts("2024-01-20 09:00:00"), None),
    (5, None, 1, ts("2024-01-20 09:00:00"), None),
]


def frames(spark):
    stored = {
        "students": spark.createDataFrame(STUDENTS, schemas.STUDENTS),
        "foods": spark.createDataFrame(FOODS, schemas.FOODS),
        "reservations": spark.createDataFrame(RESERVATIONS, schemas.RESERVATIONS),
        "transfers": spark.createDataFrame(TRANSFERS, schemas.TRANSFERS),
    }
    incoming = {
        "student_signups": STUDENT_SIGNUPS,
        "food_offers": FOOD_OFFERS,
        "reservation_requests": RESERVATION_REQUESTS,
        "transfer_requests": TRANSFER_REQUESTS,
    }
    batches, expected = {}, {}
    for name, rows in incoming.items():
        batches[name] = spark.createDataFrame([r[:-1] for r in rows], schemas.INCOMING[name])
        expected[name] = {r[0]: r[-1] for r in rows}
    return stored, batches, expected
