"""Meal-reservation analytics and data-integrity jobs on Apache Spark.

The library works over four stored tables (students, foods, reservations and
transfers) and four incoming batches of new rows for them. It provides:

* reports and audits as lazy DataFrames (``mealflow.operators``),
* integrity rules that judge incoming rows exactly as if they were inserted
  one at a time (``mealflow.operators.guards``),
* guarded appends, clustered layouts, SQL views and SQL functions
  (``mealflow.plans``),
* readers for Parquet tables and relational databases (``mealflow.sources``),
* Structured Streaming versions of the rules and live reports
  (``mealflow.streaming``),
* one entry function per job, taking ``(spark, data_dir)`` (``mealflow.jobs``).
"""

__version__ = "0.1.0"
