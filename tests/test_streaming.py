"""Streams equal the batch results, whatever the micro-batch cuts, across a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mealflow.operators import arrivals, guards, reports
from mealflow.plans import ingest
from mealflow.sources.tables import read_batch, read_stream, read_table, table_path
from mealflow.streaming import arrivals as stream_arrivals
from mealflow.streaming import guards as stream_guards
from mealflow.streaming import live
from mealflow.streaming.common import run_available
from tests.compare import assert_same_rows, spark_rows


def _chunks(source_file, n):
    table = pq.read_table(source_file).sort_by("seq")
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _deliver(chunks, folder, start):
    # Files arrive in seq order; modification times make that order explicit.
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _run_in_two_parts(spark, source_file, name, start_query, parts=6, first=2):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    chunks = _chunks(source_file, parts)
    _deliver(chunks[:first], folder, 0)
    run_available(start_query(read_stream(spark, folder, name, max_files_per_trigger=1)))
    _deliver(chunks[first:], folder, first)
    # a new query on the same checkpoint resumes after the stop
    run_available(start_query(read_stream(spark, folder, name, max_files_per_trigger=2)))


@pytest.mark.parametrize("table,batch_name", [
    ("students", "student_signups"), ("foods", "food_offers"),
    ("reservations", "reservation_requests"), ("transfers", "transfer_requests")])
def test_guard_stream_equals_batch(spark, odd, table, batch_name):
    root = tempfile.mkdtemp(prefix="guard-stream-")
    target = f"{root}/{table}"
    stored = read_table(spark, table_path(odd, table), table)
    ingest.create_table(stored, target, table)
    snapshot = ingest.read_stored(spark, target, table)
    batch = read_batch(spark, table_path(odd, batch_name), batch_name)

    _run_in_two_parts(
        spark, table_path(odd, batch_name), batch_name,
        lambda incoming: stream_guards.start_guard_stream(incoming, table, snapshot, root, target, name="t"),
    )
    expected = guards.admit(table, stored, batch)
    verdicts = stream_guards.read_verdicts(spark, root, batch.schema)
    assert_same_rows(spark_rows(verdicts), spark_rows(expected))
    accepted = expected.where(F.col("violation").isNull()).drop("seq", "violation", "message")
    assert_same_rows(spark_rows(ingest.read_stored(spark, target, table)),
                     spark_rows(stored) + spark_rows(accepted))


def _requests_as_reservations(batch):
    return batch.drop("seq")


@pytest.mark.parametrize("report", ["counts", "revenue", "remaining"])
def test_live_reports_equal_batch(spark, odd, report):
    root = tempfile.mkdtemp(prefix="live-")
    foods = read_table(spark, table_path(odd, "foods"), "foods")
    stored = read_table(spark, table_path(odd, "reservations"), "reservations")
    batch = read_batch(spark, table_path(odd, "reservation_requests"), "reservation_requests")
    if report == "counts":
        derive, schema = live.live_reservation_counts(foods), live.RESERVATION_COUNTS_SCHEMA
        expected = reports.reservation_counts_by_day(foods, _requests_as_reservations(batch))
    elif report == "revenue":
        derive, schema = live.live_daily_revenue(foods), live.DAILY_REVENUE_SCHEMA
        expected = reports.revenue_by_day(foods, _requests_as_reservations(batch)).select("day", "daily_revenue")
    else:
        derive = live.live_remaining_inventory(foods, stored, f"{root}/stored_counts")
        schema = live.REMAINING_SCHEMA
        both = stored.unionByName(_requests_as_reservations(batch))
        expected = reports.remaining_from_food_counts(foods, reports.reservations_per_food(both)).select(
            "id", "food_name", "remaining_count")
    _run_in_two_parts(
        spark, table_path(odd, "reservation_requests"), "reservation_requests",
        lambda incoming: live.start_live_report(incoming, derive, root),
    )
    assert_same_rows(spark_rows(live.read_live(spark, root, schema)), spark_rows(expected))


def test_dedup_stream_equals_first_arrivals(spark, odd):
    root = tempfile.mkdtemp(prefix="dedup-")
    batch = read_batch(spark, table_path(odd, "reservation_requests"), "reservation_requests")
    _run_in_two_parts(
        spark, table_path(odd, "reservation_requests"), "reservation_requests",
        lambda incoming: stream_arrivals.start_dedup_stream(incoming, root),
    )
    assert_same_rows(spark_rows(stream_arrivals.read_kept(spark, root)), spark_rows(arrivals.first_arrivals(batch)))
    rows = sorted((r.asDict() for r in batch.collect()), key=lambda r: r["seq"])
    seen, expected = set(), []
    for r in rows:
        if r["id"] is None or r["id"] not in seen:
            expected.append(tuple(r.values()))
        if r["id"] is not None:
            seen.add(r["id"])
    assert_same_rows(spark_rows(stream_arrivals.read_kept(spark, root)), expected)


def test_late_stream_equals_running_maximum(spark, odd):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="late-")
    batch = read_batch(spark, table_path(odd, "reservation_requests"), "reservation_requests")
    _run_in_two_parts(
        spark, table_path(odd, "reservation_requests"), "reservation_requests",
        lambda incoming: stream_arrivals.start_late_stream(incoming, root, 3600),
    )
    rows = sorted((r.asDict() for r in batch.collect()), key=lambda r: r["seq"])
    mark, expected = None, []
    for r in rows:
        t = r["reserved_at"]
        if t is None:
            continue
        if mark is not None and t < mark - dt.timedelta(hours=1):
            expected.append((r["seq"], r["id"], r["studentid"], r["foodid"], t, mark,
                             int((mark - t).total_seconds())))
        mark = t if mark is None else max(mark, t)
    assert_same_rows(spark_rows(stream_arrivals.read_late(spark, root)), expected)
    assert_same_rows(spark_rows(arrivals.late_requests(batch, 3600)), expected)
