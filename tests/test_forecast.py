"""The demand forecast equals a plain pandas computation and beats a naive
forecast on held-out days."""

import datetime as dt
import math
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mealflow.operators import forecast
from mealflow.sources.jdbc import partition_options
from mealflow.sources.tables import read_table, table_path
from tests.compare import duckdb_rows

HISTORY = """
SELECT f.name, CAST(f.served_at AS DATE) AS day, coalesce(n.n, 0) AS n
FROM foods f LEFT JOIN (SELECT foodid, count(id) AS n FROM reservations GROUP BY foodid) n ON f.id = n.foodid
WHERE f.served_at IS NOT NULL AND f.name IS NOT NULL
"""


def _normal(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name)).strip().lower()


def pandas_history(data_dir):
    h = pd.DataFrame(duckdb_rows(data_dir, HISTORY), columns=["name", "day", "n"])
    h["dish"] = h["name"].map(_normal)
    return h.groupby(["dish", "day"], as_index=False)["n"].sum()


def _effects(recent, groups, mean, sigma2):
    g = recent.groupby(groups)["n"].agg(["mean", "count"])
    between = g["mean"].var(ddof=1) - sigma2 * (1.0 / g["count"]).mean() if len(g) > 1 else float("nan")
    tau2 = max(between if between == between else 0.0, 0.0)
    if sigma2 <= 0:
        w = pd.Series(1.0, index=g.index)
    else:
        w = g["count"] * tau2 / (g["count"] * tau2 + sigma2)
    return (w * (g["mean"] - mean)).to_dict(), g["count"].to_dict()


def pandas_forecast(history, start, horizon=7, z=1.645):
    recent = history[history["day"] < start].copy()
    mean = recent["n"].mean()
    per = recent.groupby("dish")["n"].agg(["var", "count"])
    per = per[per["count"] > 1]
    sigma2 = float((per["var"] * (per["count"] - 1)).sum() / (per["count"] - 1).sum()) if len(per) else 0.0
    recent["weekday"] = recent["day"].map(lambda d: d.isoweekday() % 7 + 1)
    dish_eff, dish_days = _effects(recent, "dish", mean, sigma2)
    wd_eff, _ = _effects(recent, "weekday", mean, sigma2)
    rows = []
    for dish in history["dish"].unique():
        for i in range(horizon):
            day = start + dt.timedelta(days=i)
            f = max(mean + dish_eff.get(dish, 0.0) + wd_eff.get(day.isoweekday() % 7 + 1, 0.0), 0.0)
            rows.append((dish, day, f, math.ceil(f + z * math.sqrt(sigma2)), dish_days.get(dish, 0)))
    return rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_forecast_equals_pandas(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    foods = read_table(spark, table_path(data_dir, "foods"), "foods")
    reservations = read_table(spark, table_path(data_dir, "reservations"), "reservations")
    got = {(r[0], r[1]): tuple(r[2:]) for r in forecast.inventory_demand_forecast(foods, reservations).collect()}
    history = pandas_history(data_dir)
    start = history["day"].max() + dt.timedelta(days=1)
    expected = pandas_forecast(history, start)
    assert len(got) == len(expected)
    for dish, day, f, inv, days in expected:
        g = got[(dish, day)]
        assert math.isclose(g[0], f, rel_tol=1e-9, abs_tol=1e-9)
        assert (g[1], g[2]) == (inv, days)


def _held_out_errors(spark, history, cutoff):
    history = history.cache()
    held_out = history.where(F.col("day") > F.lit(cutoff)).toPandas()
    model, overall, per_dish_recent = [], [], []
    for offset in range(0, 56, 7):
        start = cutoff + dt.timedelta(days=offset + 1)
        past = history.where(F.col("day") < F.lit(start)).toPandas()
        pred = forecast.forecast_from_history(history, start).toPandas()
        merged = held_out[(held_out["day"] >= start) & (held_out["day"] < start + dt.timedelta(days=7))].merge(
            pred, left_on=["dish", "day"], right_on=["food_name", "day"])
        mean_all = past["reservations"].mean()
        last8 = past.sort_values("day").groupby("dish")["reservations"].apply(lambda s: s.tail(8).mean())
        model += list((merged["forecast_reservations"] - merged["reservations"]).abs())
        overall += list((mean_all - merged["reservations"]).abs())
        per_dish_recent += list((merged["dish"].map(last8).fillna(mean_all) - merged["reservations"]).abs())
    def mae(e):
        return sum(e) / len(e)

    assert len(model) > 20
    return mae(model), mae(overall), mae(per_dish_recent)


def test_forecast_on_held_out_days(spark, sf001):
    # Demand per offering in these tables does not depend on the dish, so the
    # pooled forecast must do about as well as the overall mean, and better
    # than trusting each dish's own recent days.
    foods = read_table(spark, table_path(sf001, "foods"), "foods")
    reservations = read_table(spark, table_path(sf001, "reservations"), "reservations")
    history = forecast.demand_history(foods, reservations)
    cutoff = history.agg(F.max("day")).first()[0] - dt.timedelta(days=60)
    model, overall, per_dish_recent = _held_out_errors(spark, history, cutoff)
    assert model <= overall * 1.03
    assert model < per_dish_recent


def test_forecast_learns_dishes_that_differ(spark):
    # Made-up history: a popular dish (about 100 a day) and a quiet one (about
    # 10), with noise, offered every day for a year.
    import random
    rng = random.Random(7)
    base = dt.date(2024, 1, 1)
    rows = [(dish, base + dt.timedelta(days=i), max(0, int(rng.gauss(level, 5))))
            for i in range(420) for dish, level in (("popular", 100), ("quiet", 10))]
    history = spark.createDataFrame(rows, "dish string, day date, reservations bigint")
    cutoff = base + dt.timedelta(days=360)
    model, overall, _ = _held_out_errors(spark, history, cutoff)
    assert model < overall / 5


PLAIN_BACKTEST = """
WITH span AS (SELECT max(CAST(served_at AS DATE)) - 27 AS start FROM foods),
counted AS (
  SELECT f.name, CAST(f.served_at AS DATE) AS day, coalesce(n, 0) AS n, coalesce(known, 0) AS known
  FROM foods f LEFT JOIN (
    SELECT foodid, count(id) AS n, count(id) FILTER (reserved_at < (SELECT start FROM span)) AS known
    FROM reservations GROUP BY foodid) r ON r.foodid = f.id
  WHERE f.served_at IS NOT NULL)
SELECT day, name, count(*) * (SELECT avg(known) FROM counted, span WHERE day < start) AS plain, sum(n) AS actual
FROM counted, span WHERE day >= start GROUP BY day, name
"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_backtest_covers_four_weeks_and_uses_earlier_data_only(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    foods = read_table(spark, table_path(data_dir, "foods"), "foods")
    reservations = read_table(spark, table_path(data_dir, "reservations"), "reservations")
    got = {(r[0], r[1]): (r[2], r[3]) for r in forecast.backtest_demand_forecast(foods, reservations).collect()}
    plain = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(data_dir, PLAIN_BACKTEST)}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in plain.items()}
    assert all(f >= 0 for f, _ in got.values())
    if len(got) >= 100:
        assert sum(abs(f - a) for f, a in got.values()) <= 1.05 * sum(abs(f - a) for f, a in plain.values())
    start = max(day for day, _ in got) - dt.timedelta(days=27)
    earlier = reservations.where(F.col("reserved_at") < F.lit(str(start)).cast("timestamp_ntz"))
    blind = {(r[0], r[1]): r[2] for r in forecast.backtest_demand_forecast(foods, earlier).collect()}
    assert blind == pytest.approx({k: v[0] for k, v in got.items()})


def test_jdbc_partition_options_cover_the_range():
    opts = partition_options("studentid", 1000, 1999, 8)
    assert opts == {"partitionColumn": "studentid", "lowerBound": "1000", "upperBound": "2000", "numPartitions": "8"}
    assert partition_options("id", 5, 6, 8)["numPartitions"] == "2"
    with pytest.raises(ValueError):
        partition_options("id", 6, 5, 2)
