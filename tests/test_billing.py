"""Bills: nothing is lost between bills and review, and one month can be rerun alone. Unified names stay as they are."""

import tempfile

from mealflow import jobs
from mealflow.operators import audits, repair
from tests.compare import assert_same_rows, spark_rows


def test_every_standing_meal_is_billed_or_reviewed(spark, odd):
    root = tempfile.mkdtemp(prefix="bills-")
    bills = spark_rows(jobs.bill_students(spark, odd, root=root))
    review = spark.read.parquet(f"{root}/review")
    assert sum(b[2] for b in bills) + review.count() == jobs.standing_reservations(spark, odd).distinct().count()
    assert review.where("reason IS NULL").isEmpty()
    month = bills[0][1]
    again = spark_rows(jobs.bill_students(spark, odd, month=month, root=root))
    assert_same_rows(again, [b for b in bills if b[1] == month])
    assert jobs.bill_students(spark, odd, month="1999-01", root=root).count() == 0
    kept = spark.read.schema("studentid BIGINT, meals BIGINT, amount DECIMAL(22,2), month STRING").parquet(f"{root}/bills")
    assert_same_rows(spark_rows(kept.select("studentid", "month", "meals", "amount")), bills)


def test_unified_names_have_no_variants_and_do_not_change_again(spark):
    # Made-up names: no-break spaces, decomposed accents, a tie, blanks and a null.
    names = ["Soup", "soup ", "SOUP", "Créme  brûlée", "Créme brûlée", " \t", "", None, "Soupe"]
    foods = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id BIGINT, name STRING")
    unified = repair.unify_food_names(foods)
    got = {r["id"]: r["name"] for r in unified.collect()}
    assert got == {0: "SOUP", 1: "SOUP", 2: "SOUP", 3: "Créme brûlée", 4: "Créme brûlée", 5: "", 6: "", 7: None, 8: "Soupe"}
    assert audits.food_name_variants(unified).isEmpty()
    assert_same_rows(spark_rows(repair.unify_food_names(unified)), spark_rows(unified))
