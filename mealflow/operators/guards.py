"""Integrity rules that judge a batch of incoming rows against stored rows.

An incoming batch carries a unique, non-NULL arrival order ``seq``. A guard
returns every incoming row, its columns unchanged, plus ``violation`` and
``message`` (both NULL when the row is accepted). The verdicts equal inserting
the rows one at a time in ``seq`` order, each checked against the stored rows
plus the incoming rows accepted before it; a rejected row counts for nothing,
and stored rows are never re-judged.

Two kinds of rule exist:

* a :class:`RowRule` judges each row alone (minimum inventory);
* a :class:`Quota` allows at most ``cap`` rows per key (unique student,
  unique transfer pair, per-slot and per-student caps). A NULL in any key
  column never conflicts.

How a quota is evaluated at scale. Under one quota, the accepted rows of a
key are exactly its first ``cap - stored`` incoming rows. So only the first
``cap`` rows per key are ranked (``row_number() <= cap`` is planned as a
partial top-k before the shuffle), joined with the stored count of their key,
and the accepted ``seq`` values are joined back to the batch on ``seq``. No
step sends all rows of one key to one task, so a key holding a third of the
batch costs no more than any other.

Two quotas on one table (a per-slot cap and a per-student cap) must nest: the
first's keys include the second's. Then a row passes the slot rule when it is
among the first ``slot cap - stored`` rows of its slot, and is accepted when it
is also among the first ``total cap - stored`` slot-passing rows of its
student; once a student is full every later row of theirs is rejected, so the
slot ranks never need the verdicts of the total rule. The reason reported for
a rejected row is the slot rule when its slot already held ``slot cap`` stored
or accepted rows before it, found by joining per-slot fill points to the
batch's (keys, seq) projection; the full batch is joined once, on ``seq``.
The stored per-slot counts and the accepted rows, each used several times,
are checkpointed to the shared folder, so neither table is scanned per use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealflow.schemas import TARGET_OF
from mealflow.session import dealt_by, ensure_checkpoint_dir

SEQ = "seq"
_ACCEPTED = "__accepted"
_ROW_VIOLATION = "__row_violation"
_ROW_MESSAGE = "__row_message"
_FULL_AFTER = "__full_after"
_ALWAYS_FULL = -(2**63)


@dataclass(frozen=True, eq=False)
class RowRule:
    """A rule on each row alone: ``breaks`` is true when the row is rejected
    (NULL counts as passing)."""

    violation: str
    breaks: Column
    message: Column


@dataclass(frozen=True, eq=False)
class Quota:
    """At most ``cap`` rows (stored plus accepted) per value of ``keys``.

    ``keys`` maps a key name to its expression over the table's columns.
    """

    violation: str
    keys: dict = field(default_factory=dict)
    cap: int = 1
    message: Column | None = None


def _text(value: Column) -> Column:
    # NULL renders as <NULL> so that a message is never NULL.
    return F.coalesce(value.cast("string"), F.lit("<NULL>"))


# -- the system's rules --------------------------------------------------------


def unique_student_rule() -> Quota:
    """A student number may be stored once."""
    sid = F.col("studentid")
    return Quota(
        "unique_student",
        {"studentid": sid},
        1,
        F.concat(F.lit("student with id "), _text(sid), F.lit(" already exists")),
    )


def min_inventory_rule(minimum: int = 500) -> RowRule:
    """A new food offering must stock at least ``minimum`` portions (NULL passes)."""
    return RowRule(
        "min_inventory",
        F.col("inventory") < F.lit(minimum),
        F.concat(
            F.lit("initial inventory for food "),
            _text(F.col("name")),
            F.lit(f" must be at least {minimum}"),
        ),
    )


def food_slot_rule(cap: int = 2, by_day: bool = False) -> Quota:
    """At most ``cap`` food offerings per exact serving time, or per serving day."""
    if by_day:
        day = F.to_date("served_at")
        return Quota(
            "food_slot_cap",
            {"__served_day": day},
            cap,
            F.concat(F.lit("serving day "), _text(day), F.lit(f" already has {cap} food offerings")),
        )
    return Quota(
        "food_slot_cap",
        {"served_at": F.col("served_at")},
        cap,
        F.concat(
            F.lit("serving time "), _text(F.col("served_at")), F.lit(f" already has {cap} food offerings")
        ),
    )


def student_total_rule(cap: int = 2) -> Quota:
    """At most ``cap`` reservations per student, on any dates."""
    sid = F.col("studentid")
    return Quota(
        "student_total_cap",
        {"studentid": sid},
        cap,
        F.concat(F.lit("student "), _text(sid), F.lit(f" already holds {cap} reservations")),
    )


def student_slot_rule(cap: int = 2, by_day: bool = False) -> Quota:
    """At most ``cap`` reservations per student at one exact time, or on one day."""
    sid = F.col("studentid")
    if by_day:
        day = F.to_date("reserved_at")
        return Quota(
            "student_slot_cap",
            {"studentid": sid, "__reserved_day": day},
            cap,
            F.concat(
                F.lit("student "), _text(sid), F.lit(f" already holds {cap} reservations on "), _text(day)
            ),
        )
    return Quota(
        "student_slot_cap",
        {"studentid": sid, "reserved_at": F.col("reserved_at")},
        cap,
        F.concat(
            F.lit("student "),
            _text(sid),
            F.lit(f" already holds {cap} reservations at "),
            _text(F.col("reserved_at")),
        ),
    )


def unique_pair_rule() -> Quota:
    """An ordered (source, destination) transfer pair may be logged once."""
    src, dst = F.col("srcreservationid"), F.col("dstreservationid")
    return Quota(
        "unique_pair",
        {"srcreservationid": src, "dstreservationid": dst},
        1,
        F.concat(
            F.lit("transfer from reservation "),
            _text(src),
            F.lit(" to reservation "),
            _text(dst),
            F.lit(" is already logged"),
        ),
    )


def table_rules(table: str) -> tuple[list[RowRule], list[Quota]]:
    """The rules of a stored table, in the order the system checks them."""
    if table == "students":
        return [], [unique_student_rule()]
    if table == "foods":
        return [min_inventory_rule()], [food_slot_rule()]
    if table == "reservations":
        return [], [student_slot_rule(), student_total_rule()]
    if table == "transfers":
        return [], [unique_pair_rule()]
    raise ValueError(f"no rules for table {table!r}")


# -- evaluation ------------------------------------------------------------------


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _all_known(names) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def _stored_counts(existing: DataFrame | None, keys: list[str], alias: str) -> DataFrame | None:
    if existing is None:
        return None
    rows = existing.where(_all_known(keys)).select(*keys)
    # One student or serving time may hold a large share of the rows; a pair of values does not.
    rows = dealt_by(rows, *keys) if len(keys) > 1 else rows
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def _first_within_cap(rows: DataFrame, keys: list[str], cap: int, stored: DataFrame | None, carry: list[str]) -> DataFrame:
    """Rows among the first ``cap - stored`` (by seq) of their key."""
    by_arrival = Window.partitionBy(*keys).orderBy(SEQ)
    firsts = (
        rows.select(*dict.fromkeys(keys + carry), SEQ)
        .withColumn("__rn", F.row_number().over(by_arrival))
        .where(F.col("__rn") <= cap)
    )
    if stored is None:
        return firsts.drop("__rn")
    return (
        firsts.join(stored, keys, "left")
        .where(F.col("__rn") + F.coalesce(F.col("__stored"), F.lit(0)) <= cap)
        .select(*dict.fromkeys(keys + carry), SEQ)
    )


def judge(
    existing: DataFrame | None,
    incoming: DataFrame,
    row_rules: list[RowRule] = (),
    quotas: list[Quota] = (),
) -> DataFrame:
    """Judge ``incoming`` against ``existing`` under the rules, in their order.

    Row rules come first; a row failing one takes part in no quota. At most two
    quotas are supported, and two must nest (see the module notes).
    """
    columns = incoming.columns
    if SEQ not in columns:
        raise ValueError("incoming rows need a seq column")
    if len(quotas) > 2:
        raise ValueError("at most two quotas per table are supported")
    keys = {}
    for quota in quotas:
        keys.update(quota.keys)
    rows = incoming.withColumns(keys) if keys else incoming
    stored_rows = existing.withColumns(keys) if (existing is not None and keys) else existing

    if row_rules:
        row_violation = F.coalesce(*[F.when(r.breaks, F.lit(r.violation)) for r in row_rules])
        row_message = F.coalesce(*[F.when(r.breaks, r.message) for r in row_rules])
    else:
        row_violation = row_message = F.lit(None).cast("string")
    rows = rows.withColumn(_ROW_VIOLATION, row_violation).withColumn(_ROW_MESSAGE, row_message)

    if not quotas:
        return rows.select(
            *columns, F.col(_ROW_VIOLATION).alias("violation"), F.col(_ROW_MESSAGE).alias("message")
        )
    eligible = rows.where(F.col(_ROW_VIOLATION).isNull())
    if len(quotas) == 1:
        violation, message, judged = _one_quota(stored_rows, rows, eligible, quotas[0])
    else:
        violation, message, judged = _nested_quotas(stored_rows, rows, eligible, quotas[0], quotas[1])
    return judged.select(
        *columns,
        F.coalesce(F.col(_ROW_VIOLATION), violation).alias("violation"),
        F.coalesce(F.col(_ROW_MESSAGE), message).alias("message"),
    )


def _one_quota(existing, rows, eligible, quota: Quota):
    return _one_quota_with_counts(_stored_counts(existing, list(quota.keys), "__stored"), rows, eligible, quota)


def _one_quota_with_counts(stored, rows, eligible, quota: Quota):
    keys = list(quota.keys)
    contenders = eligible.where(_all_known(keys))
    accepted = _first_within_cap(contenders, keys, quota.cap, stored, []).select(
        SEQ, F.lit(True).alias(_ACCEPTED)
    )
    judged = rows.join(accepted, SEQ, "left")
    rejected = F.col(_ROW_VIOLATION).isNull() & _all_known(keys) & F.col(_ACCEPTED).isNull()
    return F.when(rejected, F.lit(quota.violation)), F.when(rejected, quota.message), judged


def _nested_quotas(existing, rows, eligible, fine: Quota, coarse: Quota):
    if not set(coarse.keys) < set(fine.keys):
        raise ValueError("two quotas must nest: the first one's keys must include the second's")
    # One aggregation of the stored rows serves both rules: per fine key
    # (groups with a NULL fine part never match a join) and, summed, per
    # coarse key.
    stored = None if existing is None else (
        dealt_by(existing.where(_all_known(coarse.keys)).select(*fine.keys), *fine.keys)
        .groupBy(*fine.keys).agg(F.count(F.lit(1)).alias("__stored"))
    )
    return _nested_quotas_with_counts(stored, rows, eligible, fine, coarse)


def _nested_quotas_with_counts(stored, rows, eligible, fine: Quota, coarse: Quota, totals=None):
    fine_keys, coarse_keys = list(fine.keys), list(coarse.keys)
    contenders = eligible.where(_all_known(coarse_keys))
    fine_known = _all_known(fine_keys)
    # The counts and the accepted rows are each used several times below;
    # they are checkpointed to the shared folder so that neither table is
    # scanned again for each use (and a lost executor costs nothing).
    if stored is None:
        stored_fine = stored_coarse = None
    else:
        stored_fine = _materialise(stored)
        stored_coarse = totals if totals is not None else stored_fine.groupBy(*coarse_keys).agg(F.sum("__stored").alias("__stored"))

    # Rows passing the fine rule (those with a NULL fine key always pass it).
    fine_ok = _first_within_cap(contenders.where(fine_known), fine_keys, fine.cap, stored_fine, [])
    no_fine_key = contenders.where(~fine_known).select(*fine_keys, SEQ)
    slot_ok = fine_ok.unionByName(no_fine_key)
    accepted = _materialise(_first_within_cap(slot_ok, coarse_keys, coarse.cap, stored_coarse, fine_keys))

    # Where a fine key fills up: after its (cap - stored)-th accepted row, or
    # from the start when the stored rows already reach the cap.
    # Accepted rows are at most the coarse cap per coarse key, so this window
    # is bounded; groups with a NULL fine key never match a batch row below.
    in_slot = Window.partitionBy(*fine_keys).orderBy(SEQ)
    filled = accepted.withColumn("__rank", F.row_number().over(in_slot))
    if stored_fine is not None:
        filled = filled.join(stored_fine, fine_keys, "left")
        stored_n = F.coalesce(F.col("__stored"), F.lit(0))
    else:
        stored_n = F.lit(0)
    fill_points = filled.where(F.col("__rank") == F.lit(fine.cap) - stored_n).select(
        *fine_keys, F.col(SEQ).alias(_FULL_AFTER)
    )
    if stored_fine is not None:
        fill_points = fill_points.unionByName(
            stored_fine.where(F.col("__stored") >= fine.cap).select(
                *fine_keys, F.lit(_ALWAYS_FULL).cast("bigint").alias(_FULL_AFTER)
            )
        )

    # Rows arriving after their fine key filled up: found on the narrow
    # (keys, seq) projection, so the wide batch is joined once, on seq only.
    after_fill = (
        contenders.where(fine_known)
        .select(*fine_keys, SEQ)
        .join(fill_points, fine_keys)
        .where(F.col(SEQ) > F.col(_FULL_AFTER))
        .select(SEQ, F.lit(False).alias(_ACCEPTED))
    )
    outcome = accepted.select(SEQ, F.lit(True).alias(_ACCEPTED)).unionByName(after_fill)
    judged = rows.join(outcome, SEQ, "left")
    rejected = F.col(_ROW_VIOLATION).isNull() & _all_known(coarse_keys) & F.col(_ACCEPTED).isNull()
    slot_full = F.col(_ACCEPTED) == F.lit(False)
    violation = F.when(slot_full, F.lit(fine.violation)).when(rejected, F.lit(coarse.violation))
    message = F.when(slot_full, fine.message).when(rejected, coarse.message)
    return violation, message, judged


def judge_with_counts(
    incoming: DataFrame, row_rules: list[RowRule], quotas: list[Quota], counts: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """:func:`judge` with the rows that came before the batch given as counts per
    key (the first quota's keys plus ``__stored``) instead of as rows.

    With ``totals``, the counts per key of the second quota, ``counts`` may
    leave out keys that the batch does not have.
    """
    columns = incoming.columns
    rows = incoming.withColumns(quotas[0].keys)
    if row_rules:
        row_violation = F.coalesce(*[F.when(r.breaks, F.lit(r.violation)) for r in row_rules])
        row_message = F.coalesce(*[F.when(r.breaks, r.message) for r in row_rules])
    else:
        row_violation = row_message = F.lit(None).cast("string")
    rows = rows.withColumn(_ROW_VIOLATION, row_violation).withColumn(_ROW_MESSAGE, row_message)
    eligible = rows.where(F.col(_ROW_VIOLATION).isNull())
    if len(quotas) == 1:
        violation, message, judged = _one_quota_with_counts(counts, rows, eligible, *quotas)
    else:
        violation, message, judged = _nested_quotas_with_counts(counts, rows, eligible, *quotas, totals)
    return judged.select(
        *columns,
        F.coalesce(F.col(_ROW_VIOLATION), violation).alias("violation"),
        F.coalesce(F.col(_ROW_MESSAGE), message).alias("message"),
    )


# -- the guards --------------------------------------------------------------------


def guard_unique_student(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Reject a student whose number is already stored or accepted earlier."""
    return judge(existing, incoming, quotas=[unique_student_rule()])


def guard_min_inventory(incoming: DataFrame, minimum: int = 500) -> DataFrame:
    """Reject a food offering stocked below ``minimum`` (NULL passes)."""
    return judge(None, incoming, row_rules=[min_inventory_rule(minimum)])


def guard_student_total_cap(existing: DataFrame, incoming: DataFrame, cap: int = 2) -> DataFrame:
    """Reject a reservation of a student already holding ``cap`` reservations."""
    return judge(existing, incoming, quotas=[student_total_rule(cap)])


def guard_food_slot_cap(existing: DataFrame, incoming: DataFrame, cap: int = 2, by_day: bool = False) -> DataFrame:
    """Reject a food offering whose serving time (or day) already has ``cap`` offerings."""
    return judge(existing, incoming, quotas=[food_slot_rule(cap, by_day)])


def guard_student_slot_cap(
    existing: DataFrame, incoming: DataFrame, cap: int = 2, by_day: bool = False
) -> DataFrame:
    """Reject a reservation of a student already holding ``cap`` at that exact time (or day)."""
    return judge(existing, incoming, quotas=[student_slot_rule(cap, by_day)])


def guard_unique_pair(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Reject a transfer whose ordered pair is already logged or accepted earlier."""
    return judge(existing, incoming, quotas=[unique_pair_rule()])


def admit_foods(existing: DataFrame, incoming: DataFrame, minimum: int = 500, cap: int = 2) -> DataFrame:
    """Both food rules in the system's order: minimum inventory, then the slot cap."""
    return judge(existing, incoming, [min_inventory_rule(minimum)], [food_slot_rule(cap)])


def admit_reservations(existing: DataFrame, incoming: DataFrame, slot_cap: int = 2, total_cap: int = 2) -> DataFrame:
    """Both reservation rules in the system's order: the slot cap, then the total cap."""
    return judge(existing, incoming, quotas=[student_slot_rule(slot_cap), student_total_rule(total_cap)])


def admit(table: str, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Judge ``incoming`` under all rules of stored table ``table``."""
    row_rules, quotas = table_rules(table)
    return judge(existing, incoming, row_rules, quotas)


def admission_summary(stored: dict[str, DataFrame], incoming: dict[str, DataFrame]) -> DataFrame:
    """Rows per (incoming batch, verdict) under each table's rules.

    ``stored`` maps table names to stored rows and ``incoming`` maps batch
    names (``student_signups``, ...) to batches; ``verdict`` is the violation,
    or ``accepted``. A health report for one ingestion run.
    """
    parts = []
    for batch_name, batch in incoming.items():
        table = TARGET_OF[batch_name]
        parts.append(
            admit(table, stored[table], batch)
            .groupBy(F.coalesce(F.col("violation"), F.lit("accepted")).alias("verdict"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(batch_name).alias("batch"), "verdict", "rows")
        )
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
