"""Alert rules: typed scan, armed filter, one rule per code, edits and disarms.

The rule table holds stored text. Status ``'2'`` is armed and ``'1'`` fired
or off; comparisons are exact, with no trimming. Thresholds become decimals
only when their text is a plain decimal number.

Edits and disarms are change rows over the rule table, merged per row key
with the keyed merge: a null field means "unchanged", so a disarm (status
only) keeps the thresholds and no edit can clear a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.numbers import decimal_text
from tickwatch.operators.merge import keyed_merge
from tickwatch.schemas import ARMED, FIRED, RULE_COLUMNS, THRESHOLDS

_LONG_MIN = -(2 ** 63)


def typed_rules(rules: DataFrame) -> DataFrame:
    """Thresholds as DECIMAL(20,8); key, code and status stay text."""
    return rules.select("rowkey", "code", "status",
                        *[decimal_text(F.col(t)).alias(t) for t in THRESHOLDS])


def rule_scan(rules: DataFrame, status: str | None = None) -> DataFrame:
    """Typed rule rows, optionally only those whose status equals ``status`` exactly."""
    if status is not None:
        rules = rules.where(F.col("status") == F.lit(status))
    return typed_rules(rules)


def armed_rules(rules: DataFrame) -> DataFrame:
    """Typed rule rows whose status is exactly ``'2'``."""
    return rule_scan(rules, ARMED)


def armed_rule_count(rules: DataFrame) -> DataFrame:
    """One row ``n``: the number of armed rule rows, before one rule per code is picked."""
    return rules.where(F.col("status") == F.lit(ARMED)).agg(F.count(F.lit(1)).alias("n"))


def rule_index(armed: DataFrame) -> DataFrame:
    """One armed rule per code: the row with the greatest row key supplies every field.

    Input: typed armed rows. Rows with a null code are dropped. The winning
    row is taken whole (a struct max led by the row key), so thresholds are
    never mixed across rows.
    """
    best = F.max(F.struct("rowkey", *THRESHOLDS)).alias("best")
    return (armed.where(F.col("code").isNotNull()).groupBy("code").agg(best)
            .select("code", "best.rowkey", *[F.col("best." + t).alias(t) for t in THRESHOLDS]))


def edit_changes(edits: DataFrame) -> DataFrame:
    """Rule edits as change rows ``RULE_COLUMNS + [edit_ts, edit_id]``.

    A retried edit (same ``edit_id``) counts once: its copies are equal in
    every column, so a hash ``distinct`` drops them. A null row key targets the
    row keyed by the code; an edit with neither is ignored.
    """
    once = edits.select("edit_id", "edit_ts", *RULE_COLUMNS).distinct()
    return (once.withColumn("rowkey", F.coalesce(F.col("rowkey"), F.col("code")))
            .where(F.col("rowkey").isNotNull())
            .select(*RULE_COLUMNS, "edit_ts", "edit_id"))


def write_order(phase: int, micros: Column, ident: Column) -> Column:
    """Order of a rule write: ``(instant in micros, phase, id)``.

    Base rows come first; at one instant a disarm (phase 0) precedes an edit
    (phase 1), so an edit landing at a batch start is ordered after that
    batch's disarms.
    """
    return F.struct(micros.cast("bigint").alias("t"), F.lit(phase).alias("phase"), ident.cast("bigint").alias("id"))


def base_order() -> Column:
    return write_order(-1, F.lit(_LONG_MIN), F.lit(0))


def edit_order() -> Column:
    return write_order(1, F.unix_micros(F.col("edit_ts")), F.col("edit_id"))


def merge_rules(changes: DataFrame) -> DataFrame:
    """Merge rule change rows (with an ``_order`` column) into the rule table."""
    fields = [c for c in RULE_COLUMNS if c != "rowkey"]
    return keyed_merge(changes, ["rowkey"], fields, F.col("_order")).select(*RULE_COLUMNS)


def rule_history(changes: DataFrame) -> DataFrame:
    """Every version of every rule row: ``rowkey, version, valid_from, valid_to, cause`` and the row's fields.

    ``changes`` are rule change rows with their ``_order``. The writes of one instant make one version, if they leave
    any field different. ``cause`` tells what the last of them was: ``base``, ``edit`` or ``alert`` (a disarm).
    """
    fields = [c for c in RULE_COLUMNS if c != "rowkey"]
    in_order = Window.partitionBy("rowkey").orderBy("_order")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = changes.select("rowkey", "_order", F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in fields]).alias("state"),
                           F.lead("_order.t").over(in_order).alias("next"))
    settled = state.where(F.col("next").isNull() | (F.col("next") != F.col("_order.t")))
    new = settled.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    phase, since = F.col("_order.phase"), F.when(F.col("_order.phase") >= 0, F.timestamp_micros("_order.t"))
    return new.select("rowkey", F.row_number().over(in_order).alias("version"), since.alias("valid_from"), F.lead(since).over(in_order).alias("valid_to"),
                      F.when(phase < 0, "base").when(phase == 0, "alert").otherwise("edit").alias("cause"), "state.*")


def rule_upsert(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the rule table as partial upserts (stored text kept exactly)."""
    base = rules.select(*RULE_COLUMNS, base_order().alias("_order"))
    changes = edit_changes(edits).select(*RULE_COLUMNS, edit_order().alias("_order"))
    return merge_rules(base.unionByName(changes))


def disarm_changes(rules: DataFrame, fired_codes: DataFrame) -> DataFrame:
    """Change rows writing status ``'1'`` to every armed row of each fired code.

    ``fired_codes`` has a ``code`` column; repeats are harmless.
    """
    codes = fired_codes.select("code").distinct()
    armed = rules.where(F.col("status") == F.lit(ARMED)).select("rowkey", "code")
    return armed.join(codes, "code", "left_semi").select("rowkey", F.lit(FIRED).alias("status"))


def apply_disarms(rules: DataFrame, disarms: DataFrame) -> DataFrame:
    """The rule table after status-only change rows; thresholds and other rows unchanged."""
    base = rules.select(*RULE_COLUMNS, base_order().alias("_order"))
    nulls = [F.lit(None).cast("string").alias(c) for c in RULE_COLUMNS if c not in ("rowkey", "status")]
    changes = disarms.select("rowkey", "status", *nulls,
                             write_order(0, F.lit(0), F.lit(0)).alias("_order"))
    return merge_rules(base.unionByName(changes))
