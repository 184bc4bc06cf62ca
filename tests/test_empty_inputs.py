"""Empty tables and batches: reports stay well-formed, rules accept everything."""

from mealflow import schemas
from mealflow.operators import audits, forecast, guards, rebooking, reports
from tests.fixture_tables import frames


def _empty(spark, name):
    return spark.createDataFrame([], schemas.ALL[name])


def test_reports_on_empty_tables(spark):
    foods, res = _empty(spark, "foods"), _empty(spark, "reservations")
    students, transfers = _empty(spark, "students"), _empty(spark, "transfers")
    assert reports.reservation_counts(foods, res, "2024-01-15").count() == 0
    assert [tuple(r) for r in reports.daily_revenue(foods, res, "2024-01-15").collect()] == [(None,)]
    assert reports.remaining_inventory(foods, res).count() == 0
    assert reports.recent_transfers(transfers).count() == 0
    assert reports.daily_summary(foods, res).count() == 0
    assert forecast.backtest_demand_forecast(foods, res).count() == 0
    assert rebooking.with_new_reservations(rebooking.plan_rebooking(foods, res), res, transfers).count() == 0
    summary = {r["rule"]: r["violating_rows"] for r in audits.integrity_summary(students, foods, res, transfers).collect()}
    assert len(summary) == 9 and set(summary.values()) == {0}


def test_rules_with_nothing_stored_and_empty_batches(spark):
    stored, batches, _ = frames(spark)
    for table, batch in (("students", "student_signups"), ("reservations", "reservation_requests"),
                         ("foods", "food_offers"), ("transfers", "transfer_requests")):
        assert guards.admit(table, stored[table], _empty(spark, batch)).count() == 0
        verdicts = guards.admit(table, _empty(spark, table), batches[batch]).collect()
        assert len(verdicts) == batches[batch].count()
    # with nothing stored, only in-batch repeats and low inventory are refused
    verdicts = {r["seq"]: r["violation"] for r in
                guards.admit("students", _empty(spark, "students"), batches["student_signups"]).collect()}
    assert verdicts == {1: None, 2: None, 3: "unique_student", 4: None, 5: None}
