"""One entry function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Each
function reads what it needs with :func:`mealflow.sources.read_table` and
returns a DataFrame. Jobs that write (appends, layouts, streams) write under a
fresh run folder inside the shared folder named by ``spark.checkpoint.dir``
and return the rows they wrote, read back from storage.

Daily reports run for the latest serving day on record: on a historical copy of
the tables the current date matches nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow import schemas
from mealflow.operators import approx, archive, audits, billing, forecast, graph, guards, repair, reports
from mealflow.plans import ingest, layout, nightly, rebooking
from mealflow.session import run_folder
from mealflow.sources.tables import read_batch, read_stream, read_table, table_path
from mealflow.streaming import arrivals as stream_arrivals
from mealflow.streaming import guards as stream_guards
from mealflow.streaming import live
from mealflow.streaming import transfers as stream_transfers
from mealflow.streaming.common import run_available


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def _batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_batch(spark, table_path(data_dir, name), name)


def latest_serving_day(foods: DataFrame) -> dt.date | None:
    """The calendar date of the latest ``served_at`` in ``foods`` (one scalar)."""
    return foods.agg(F.max(F.to_date("served_at"))).first()[0]


def _latest_day(spark: SparkSession, data_dir: str):
    day = latest_serving_day(_table(spark, data_dir, "foods"))
    # An empty menu falls back to the current date, as the live system does.
    return day


# -- reports -----------------------------------------------------------------


def reservation_counts(spark: SparkSession, data_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Reservations per food name for ``day``, by default the latest serving day."""
    return reports.reservation_counts(
        _table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"), day or _latest_day(spark, data_dir)
    )


def daily_roster(spark: SparkSession, data_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Students, reservations and foods for ``day``, by default the latest serving day."""
    return reports.daily_roster(
        _table(spark, data_dir, "students"),
        _table(spark, data_dir, "reservations"),
        _table(spark, data_dir, "foods"),
        day or _latest_day(spark, data_dir),
    )


def recent_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent transfers."""
    return reports.recent_transfers(_table(spark, data_dir, "transfers"), 10)


def daily_revenue(spark: SparkSession, data_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Revenue of ``day``, by default the latest serving day."""
    return reports.daily_revenue(
        _table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"), day or _latest_day(spark, data_dir)
    )


def remaining_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory left per food offering after all reservations."""
    return reports.remaining_inventory(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def remaining_inventory_for_day(spark: SparkSession, data_dir: str, day: str | dt.date | None = None) -> DataFrame:
    """Inventory left per food offering after the reservations made on ``day``, by default the latest serving day."""
    return reports.remaining_inventory_for_day(
        _table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"), day or _latest_day(spark, data_dir)
    )


def student_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who reserved what, over all time."""
    return reports.student_foods(
        _table(spark, data_dir, "students"), _table(spark, data_dir, "reservations"), _table(spark, data_dir, "foods")
    )


def reservation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, original food and new food of every transfer."""
    return reports.reservation_changes(
        _table(spark, data_dir, "transfers"),
        _table(spark, data_dir, "reservations"),
        _table(spark, data_dir, "foods"),
        _table(spark, data_dir, "students"),
    )


def student_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of student 1001, the shared walk-in counter account."""
    return reports.student_lookup(_table(spark, data_dir, "students"), 1001)


def duplicate_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer pairs logged more than once."""
    return reports.duplicate_transfer_pairs(_table(spark, data_dir, "transfers"))


def reservation_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation counts per serving day and food name."""
    return reports.reservation_counts_by_day(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and reservation count per serving day."""
    return reports.revenue_by_day(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and reservation count per serving month."""
    return reports.revenue_by_month(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def top_foods_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most reserved dishes of each month, ties kept."""
    return reports.top_foods_by_month(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def student_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations and spending per student."""
    return reports.student_spend(_table(spark, data_dir, "reservations"), _table(spark, data_dir, "foods"))


def food_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each offering's inventory that is reserved."""
    return reports.food_fill_rate(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def oversold_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offerings with more reservations than inventory."""
    return reports.oversold_foods(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def unreserved_portions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portions stocked, reserved and left unreserved per serving day."""
    return reports.unreserved_portions_by_day(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def transfer_activity_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers out of and into each student's reservations."""
    return reports.transfer_activity_by_student(
        _table(spark, data_dir, "transfers"), _table(spark, data_dir, "reservations")
    )


def cross_student_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that moved a reservation between students."""
    return reports.cross_student_transfers(
        _table(spark, data_dir, "transfers"), _table(spark, data_dir, "reservations")
    )


def late_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations recorded after their food was served."""
    return reports.late_reservations(_table(spark, data_dir, "reservations"), _table(spark, data_dir, "foods"))


# -- integrity rules on incoming batches ------------------------------------------


def guard_unique_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on student sign-ups under the unique student number rule."""
    return guards.guard_unique_student(_table(spark, data_dir, "students"), _batch(spark, data_dir, "student_signups"))


def guard_min_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on food offers under the minimum opening inventory of 500."""
    return guards.guard_min_inventory(_batch(spark, data_dir, "food_offers"), 500)


def guard_student_total_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on reservation requests under the two-reservations-per-student cap."""
    return guards.guard_student_total_cap(
        _table(spark, data_dir, "reservations"), _batch(spark, data_dir, "reservation_requests"), 2
    )


def guard_food_slot_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on food offers under the two-offerings-per-serving-time cap."""
    return guards.guard_food_slot_cap(_table(spark, data_dir, "foods"), _batch(spark, data_dir, "food_offers"), 2)


def guard_student_slot_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on reservation requests under the two-per-student-per-exact-time cap."""
    return guards.guard_student_slot_cap(
        _table(spark, data_dir, "reservations"), _batch(spark, data_dir, "reservation_requests"), 2
    )


def guard_unique_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on transfer requests under the unique ordered pair rule."""
    return guards.guard_unique_pair(_table(spark, data_dir, "transfers"), _batch(spark, data_dir, "transfer_requests"))


def admit_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on food offers under both food rules, first failure reported."""
    return guards.admit_foods(_table(spark, data_dir, "foods"), _batch(spark, data_dir, "food_offers"))


def admit_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on reservation requests under both student rules, first failure reported."""
    return guards.admit_reservations(
        _table(spark, data_dir, "reservations"), _batch(spark, data_dir, "reservation_requests")
    )


def admission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts for all four incoming batches under their tables' rules."""
    stored = {name: _table(spark, data_dir, name) for name in schemas.STORED}
    incoming = {name: _batch(spark, data_dir, name) for name in schemas.INCOMING}
    return guards.admission_summary(stored, incoming)


def guard_food_day_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on food offers allowing two offerings per serving day."""
    return guards.guard_food_slot_cap(
        _table(spark, data_dir, "foods"), _batch(spark, data_dir, "food_offers"), 2, by_day=True
    )


def guard_student_day_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on reservation requests allowing one reservation per student per day."""
    return guards.guard_student_slot_cap(
        _table(spark, data_dir, "reservations"), _batch(spark, data_dir, "reservation_requests"), 1, by_day=True
    )


def guard_student_one_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on reservation requests allowing one reservation per student in total."""
    return guards.guard_student_total_cap(
        _table(spark, data_dir, "reservations"), _batch(spark, data_dir, "reservation_requests"), 1
    )


# -- audits of the stored tables ---------------------------------------------------


def audit_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student numbers held by more than one row."""
    return audits.audit_duplicate_students(_table(spark, data_dir, "students"))


def audit_student_total_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students already holding more than two stored reservations."""
    return audits.audit_student_total_cap(_table(spark, data_dir, "reservations"), 2)


def audit_food_slot_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving times already held by more than two offerings."""
    return audits.audit_food_slot_cap(_table(spark, data_dir, "foods"), 2)


def audit_student_slot_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students holding more than two reservations at one exact time."""
    return audits.audit_student_slot_cap(_table(spark, data_dir, "reservations"), 2)


def audit_food_day_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving days already held by more than two offerings."""
    return audits.audit_food_day_cap(_table(spark, data_dir, "foods"), 2)


def audit_student_day_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students holding more than one reservation on one calendar day."""
    return audits.audit_student_day_cap(_table(spark, data_dir, "reservations"), 1)


def audit_low_inventory_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offerings stocked below 500."""
    return audits.audit_low_inventory_foods(_table(spark, data_dir, "foods"), 500)


def orphan_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations of unknown students or foods."""
    return audits.orphan_reservations(
        _table(spark, data_dir, "reservations"), _table(spark, data_dir, "students"), _table(spark, data_dir, "foods")
    )


def orphan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers pointing to unknown reservations."""
    return audits.orphan_transfers(_table(spark, data_dir, "transfers"), _table(spark, data_dir, "reservations"))


def duplicate_reservation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation rows stored more than once."""
    return audits.duplicate_reservation_rows(_table(spark, data_dir, "reservations"))


def food_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish names spelled in several ways."""
    return audits.food_name_variants(_table(spark, data_dir, "foods"))


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking each rule of the system."""
    return audits.integrity_summary(
        _table(spark, data_dir, "students"),
        _table(spark, data_dir, "foods"),
        _table(spark, data_dir, "reservations"),
        _table(spark, data_dir, "transfers"),
    )


# -- jobs that write ---------------------------------------------------------------


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reservations without exact repeats; returns the written rows."""
    target = run_folder(spark, "clean_reservations") + "/reservations"
    return layout.clean_reservations(_table(spark, data_dir, "reservations"), target)


def cluster_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write students laid out by student number; returns the written rows."""
    target = run_folder(spark, "cluster_students") + "/students"
    return layout.write_clustered(_table(spark, data_dir, "students"), target, "studentid")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-day summary, one folder per day; returns the published rows."""
    target = run_folder(spark, "daily_summary") + "/summary"
    summary = reports.daily_summary(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))
    layout.publish_by_day(summary, target)
    return layout.read_published(spark, target, schema=summary.schema).select(
        "day", "foods_served", "reservation_count", "distinct_students", "revenue", "oversold_foods"
    )


def standing_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reservations that still stand after all transfers; returns the written rows."""
    target = run_folder(spark, "standing_reservations") + "/reservations"
    return layout.write_table(
        repair.standing_reservations(_table(spark, data_dir, "reservations"), _table(spark, data_dir, "transfers")), target)


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the stored tables without repeated keys or unknown references; returns rows removed per table."""
    tables = {name: _table(spark, data_dir, name) for name in schemas.STORED}
    return repair.repair_tables(tables, run_folder(spark, "repair_stored_tables"))


def unify_food_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write foods with one spelling per dish; returns the written rows."""
    target = run_folder(spark, "unify_food_names") + "/foods"
    return layout.write_table(repair.unify_food_names(_table(spark, data_dir, "foods")), target)


def bill_students(spark: SparkSession, data_dir: str, month: str | None = None, root: str | None = None) -> DataFrame:
    """Write each student's bill per serving month for the meals that still stand; returns the bills."""
    tables = {name: _table(spark, data_dir, name) for name in schemas.STORED}
    standing = repair.standing_reservations(tables["reservations"], tables["transfers"])
    return billing.bill_students(standing, tables["students"], tables["foods"], root or run_folder(spark, "bill_students"), month)


def archive_served_meals(spark: SparkSession, data_dir: str, before: str | None = None, root: str | None = None) -> DataFrame:
    """Part past reservations and their transfers from the live ones; returns the archived reservations.

    Past means served before the date ``before``, by default the first day of the latest month of serving.
    """
    foods, reservations, transfers = (_table(spark, data_dir, name) for name in ("foods", "reservations", "transfers"))
    start = F.lit(before).cast("date") if before else F.lit(foods.agg(F.trunc(F.max("served_at"), "month")).first()[0])
    return archive.archive_served_meals(foods, reservations, transfers, start, root or run_folder(spark, "archive_served_meals"))


def rebook_oversold_meals(
    spark: SparkSession, data_dir: str, day: str | None = None, root: str | None = None, run: str = "rebooking"
) -> DataFrame:
    """Move reservations beyond a food's stock to foods of the same day with portions left; returns the surplus ones.

    With ``day`` (``YYYY-MM-DD``) only foods served from that date on are considered.
    """
    root = root or run_folder(spark, "rebook_oversold_meals")
    for table in ("reservations", "transfers"):
        ingest.open_table(_table(spark, data_dir, table), f"{root}/{table}", table)
    return rebooking.rebook_oversold_meals(_table(spark, data_dir, "foods"), root, run, day)


# -- estimates ---------------------------------------------------------------------


def approx_students_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per serving day."""
    return approx.approx_students_per_day(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile reservation lead time per dish."""
    return approx.approx_lead_time_quantiles(
        _table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations")
    )


def approx_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students holding at least 1% of all reservations, with estimated counts."""
    return approx.approx_top_students(_table(spark, data_dir, "reservations"), 0.01, 0.001)


# -- transfer graph ----------------------------------------------------------------


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final reservations reached from each moved reservation, with hop counts."""
    return graph.transfer_chains(_table(spark, data_dir, "transfers"))


def transfer_final_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of the first and final reservations of every transfer chain."""
    return graph.transfer_final_owners(_table(spark, data_dir, "transfers"), _table(spark, data_dir, "reservations"))


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reservations connected by transfers."""
    return graph.transfer_groups(_table(spark, data_dir, "transfers"))


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations moved back to themselves, with the shortest cycle length."""
    return graph.transfer_cycles(_table(spark, data_dir, "transfers"))


# -- guarded appends ---------------------------------------------------------------


# Each takes ``root``, the folder of its tables. A folder that already holds them is
# appended to in place, and a stopped job called again with it carries on. Without
# ``root`` the job starts from a copy of the stored table in a folder of its own.


def _ingest(spark: SparkSession, data_dir: str, table: str, batch_name: str, mode: str, root: str | None) -> DataFrame:
    root = root or run_folder(spark, f"ingest_{table}")
    ingest.open_table(_table(spark, data_dir, table), f"{root}/{table}", table)
    return ingest.guarded_append(
        _batch(spark, data_dir, batch_name),
        table,
        f"{root}/{table}",
        f"{root}/{table}_quarantine",
        f"{root}/{table}_verdicts",
        batch_name,
        mode,
    )


def ingest_students(spark: SparkSession, data_dir: str, mode: str = "quarantine", root: str | None = None) -> DataFrame:
    """Append student sign-ups to students under the uniqueness rule."""
    return _ingest(spark, data_dir, "students", "student_signups", mode, root)


def ingest_foods(spark: SparkSession, data_dir: str, mode: str = "quarantine", root: str | None = None) -> DataFrame:
    """Append food offers to foods under both food rules."""
    return _ingest(spark, data_dir, "foods", "food_offers", mode, root)


def ingest_reservations(spark: SparkSession, data_dir: str, mode: str = "quarantine", root: str | None = None) -> DataFrame:
    """Append reservation requests to reservations under both student rules."""
    return _ingest(spark, data_dir, "reservations", "reservation_requests", mode, root)


def ingest_transfers(spark: SparkSession, data_dir: str, mode: str = "quarantine", root: str | None = None) -> DataFrame:
    """Append transfer requests to transfers under the unique-pair rule."""
    return _ingest(spark, data_dir, "transfers", "transfer_requests", mode, root)


def nightly_load(spark: SparkSession, data_dir: str, root: str | None = None, load: str = "night") -> DataFrame:
    """Append all four incoming batches and publish the summaries of the days they changed."""
    batches = {name: _batch(spark, data_dir, name) for name in schemas.INCOMING}
    root = root or run_folder(spark, "nightly_load")
    for table in schemas.STORED:
        ingest.open_table(_table(spark, data_dir, table), f"{root}/{table}", table)
    return nightly.nightly_load(batches, root, load)


# -- streams -----------------------------------------------------------------------
# Each job reads its incoming batch as a stream (new files arriving in a
# folder; here the one given file), runs until all available input is
# processed, and returns what the stream wrote. ``root`` names the folder of its
# checkpoint and results: a job called again with it carries on where it stopped.


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name)


def _guard_stream(spark: SparkSession, data_dir: str, table: str, batch_name: str, root: str | None) -> DataFrame:
    root = root or run_folder(spark, f"stream_guard_{table}")
    target = f"{root}/{table}"
    # The rules read the stored rows' counts from the first start's snapshot.
    snapshot = ingest.open_table(_table(spark, data_dir, table), target, table)
    incoming = _stream(spark, data_dir, batch_name)
    run_available(stream_guards.start_guard_stream(incoming, table, snapshot, root, target, name=batch_name))
    return stream_guards.read_verdicts(spark, root, incoming.schema)


def stream_guard_students(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Student sign-ups judged on a stream under the uniqueness rule."""
    return _guard_stream(spark, data_dir, "students", "student_signups", root)


def stream_guard_foods(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Food offers judged on a stream under both food rules."""
    return _guard_stream(spark, data_dir, "foods", "food_offers", root)


def stream_guard_reservations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reservation requests judged on a stream under both student rules."""
    return _guard_stream(spark, data_dir, "reservations", "reservation_requests", root)


def stream_guard_transfers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Transfer requests judged on a stream under the unique-pair rule."""
    return _guard_stream(spark, data_dir, "transfers", "transfer_requests", root)


def stream_admission_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live verdict counts per rule while all four incoming batches stream in."""
    root = root or run_folder(spark, "stream_admission_summary")
    incoming = {name: _stream(spark, data_dir, name) for name in schemas.INCOMING}
    stored = {name: _table(spark, data_dir, name) for name in schemas.STORED}
    for query in stream_guards.start_admission_streams(incoming, stored, root):
        run_available(query)
    return stream_guards.read_admission_summary(spark, root)


def stream_release_transfers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streamed transfer requests, each released once both its reservations are known."""
    root = root or run_folder(spark, "stream_release_transfers")
    reservations = [_stream(spark, data_dir, name) for name in ("reservations", "reservation_requests")]
    run_available(stream_transfers.start_release_stream(_stream(spark, data_dir, "transfer_requests"), reservations, root))
    return stream_transfers.read_released(spark, root)


def stream_reservation_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live reservation counts per serving day and dish from streamed requests."""
    root = root or run_folder(spark, "stream_reservation_counts")
    derive = live.live_reservation_counts(_table(spark, data_dir, "foods"))
    run_available(live.start_live_report(_stream(spark, data_dir, "reservation_requests"), derive, root))
    return live.read_live(spark, root, live.RESERVATION_COUNTS_SCHEMA)


def stream_daily_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live revenue per serving day from streamed requests."""
    root = root or run_folder(spark, "stream_daily_revenue")
    derive = live.live_daily_revenue(_table(spark, data_dir, "foods"))
    run_available(live.start_live_report(_stream(spark, data_dir, "reservation_requests"), derive, root))
    return live.read_live(spark, root, live.DAILY_REVENUE_SCHEMA)


def stream_remaining_inventory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live remaining inventory per offering: stored reservations plus streamed requests."""
    root = root or run_folder(spark, "stream_remaining_inventory")
    derive = live.live_remaining_inventory(
        _table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"), f"{root}/stored_counts"
    )
    run_available(live.start_live_report(_stream(spark, data_dir, "reservation_requests"), derive, root))
    return live.read_live(spark, root, live.REMAINING_SCHEMA)


def stream_dedup_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streamed requests with repeated reservation ids dropped."""
    root = root or run_folder(spark, "stream_dedup_requests")
    run_available(stream_arrivals.start_dedup_stream(_stream(spark, data_dir, "reservation_requests"), root))
    return stream_arrivals.read_kept(spark, root)


def stream_late_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streamed requests arriving more than an hour after later-timed ones."""
    root = root or run_folder(spark, "stream_late_requests")
    run_available(stream_arrivals.start_late_stream(_stream(spark, data_dir, "reservation_requests"), root, 3600))
    return stream_arrivals.read_late(spark, root)


def inventory_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations expected per dish for the next seven days, with an inventory suggestion."""
    return forecast.inventory_demand_forecast(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))


def backtest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual reservations per day and food name over the latest four weeks of serving days."""
    return forecast.backtest_demand_forecast(_table(spark, data_dir, "foods"), _table(spark, data_dir, "reservations"))
