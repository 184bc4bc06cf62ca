"""Physical plans of the batch jobs: no row-at-a-time Python, no Cartesian or
nested-loop joins, windows partitioned, filters and columns pushed to scans."""

import re

import pytest

from mealflow import jobs

BATCH_JOBS = [
    "reservation_counts", "daily_roster", "recent_transfers", "daily_revenue", "remaining_inventory",
    "remaining_inventory_for_day", "student_foods", "reservation_changes", "student_lookup",
    "duplicate_transfer_pairs", "reservation_counts_by_day", "revenue_by_day", "revenue_by_month",
    "top_foods_by_month", "student_spend", "food_fill_rate", "oversold_foods", "unreserved_portions_by_day", "transfer_activity_by_student",
    "cross_student_transfers", "late_reservations", "guard_unique_student", "guard_min_inventory",
    "guard_student_total_cap", "guard_food_slot_cap", "guard_student_slot_cap", "guard_unique_pair",
    "admit_foods", "admit_reservations", "guard_food_day_cap", "guard_student_day_cap",
    "guard_student_one_reservation", "admission_summary", "audit_duplicate_students", "audit_student_total_cap",
    "audit_food_slot_cap", "audit_student_slot_cap", "audit_food_day_cap", "audit_student_day_cap",
    "audit_low_inventory_foods", "orphan_reservations", "orphan_transfers", "duplicate_reservation_rows",
    "integrity_summary", "approx_students_per_day", "approx_lead_time_quantiles",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_stays_in_the_jvm(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                 "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node
    for window in re.findall(r"Window \[.*", plan):
        assert "], [], [" not in window, window


def test_lookup_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(jobs.student_lookup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(studentid), EqualTo(studentid,1001)]" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.reservation_counts(spark, sf0001))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<foodid:bigint,id:bigint>" in " ".join(scans) or "struct<id:bigint,foodid:bigint>" in " ".join(scans)
    assert all("studentid" not in s for s in scans)
    assert any("PushedFilters: [IsNotNull(served_at), GreaterThanOrEqual(served_at" in line for line in plan.split("\n"))


@pytest.mark.parametrize("name", ["guard_unique_student", "guard_student_total_cap", "guard_unique_pair",
                                  "admit_foods", "guard_student_slot_cap"])
def test_rule_ranking_is_limited_before_the_shuffle(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    windows = [line for line in lines if re.search(r"\bWindow \[", line)]
    assert partial
    assert len(windows) <= len(partial)


def test_nested_rules_rank_within_the_cap_and_scan_each_table_once_more(spark, sf0001):
    from mealflow.operators import guards
    from mealflow.sources.tables import read_batch, table_path
    batch = read_batch(spark, table_path(sf0001, "reservation_requests"), "reservation_requests")
    ranked = guards._first_within_cap(batch.where("studentid IS NOT NULL"), ["studentid", "reserved_at"], 2, None, [])
    assert "WindowGroupLimit" in plan_text(ranked) and "Partial" in plan_text(ranked)
    spark.sparkContext.setLogLevel("ERROR")
    final = plan_text(jobs.admit_reservations(spark, sf0001))
    # counts and accepted rows come from checkpoints; the batch is read for the
    # final join and for the rows after a slot filled
    assert len(re.findall(r"FileScan parquet .*reservation_requests", final)) <= 2
    assert not re.findall(r"FileScan parquet .*/reservations\.parquet", final)
