"""Batch replay of the fire-then-disarm alert loop, with rule edits in force.

The live job processes 3-second batches in order. For batch N it reads the
rule table merged with every edit that landed before N's start and with the
disarms of earlier batches, indexes one armed rule per code, and fires every
tick of batch N that passes a test. When code c fires in batch M, every row
of c armed at M's start gets status '1', ordered after all edits before M's
start and before all later edits.

Replaying that loop batch by batch would be a driver loop over tens of
thousands of batches. Instead the replay uses two facts:

* A code's rules change only at edit instants. Between two consecutive edit
  instants touching code c (an *epoch*), only c's own firing changes its
  state, and a firing disarms every armed row of c, so c fires at most once
  per epoch.
* A rule row is armed at an epoch when its latest status write is '2' and
  it was not disarmed since that write took effect.

So the epoch of every (code, batch) is found once, with a window over those
pairs, and ticks meet the rows in force by equality. A partial aggregation
keeps the first matching batch per (code, epoch, row). What remains per code is
its epochs with a match, folded in order by the built-in ``aggregate``.

A disarm is a write on the row and moves with it: a row whose code is changed
by an edit stays disarmed under its new code until its status is written again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.keys import BATCH_SECONDS, batch_id
from tickwatch.functions.numbers import decimal_text
from tickwatch.operators.alerts import MATCH_COLUMNS, alert_reason, with_trade_key
from tickwatch.operators.decode import with_late
from tickwatch.operators.rules import edit_changes, merge_rules, rule_history, write_order, base_order, edit_order
from tickwatch.schemas import ARMED, FIRED, RULE_COLUMNS, THRESHOLDS
from tickwatch.session import materialize

# Batch number standing for "before any batch" (base rows), and a lower one for "no firing yet".
BEFORE_ALL = -(2 ** 62)
NO_FIRING = BEFORE_ALL - 1
_MICROS = BATCH_SECONDS * 1_000_000


def effective_batch(ts):
    """First batch whose start is strictly after ``ts``: an edit is in force from there."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint") + F.lit(1)


def rule_versions(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Each rule row's state over time.

    One row per (rowkey, version): ``code, status`` and threshold text in force
    from batch ``valid_from`` up to ``valid_to`` (exclusive, null = open), and
    the batches from which its last status write (``status_since``) and its
    stay under its current code (``code_since``) count.
    """
    base = rules.select(*RULE_COLUMNS, F.lit(None).cast("timestamp").alias("edit_ts"),
                        F.lit(None).cast("bigint").alias("edit_id"), F.lit(-1).alias("phase"),
                        F.lit(BEFORE_ALL).cast("bigint").alias("eff"))
    changes = edit_changes(edits).withColumn("phase", F.lit(1)).withColumn("eff", effective_batch(F.col("edit_ts")))
    writes = base.unionByName(changes)
    order = ["phase", "edit_ts", "edit_id"]
    w = Window.partitionBy("rowkey").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fields = [c for c in RULE_COLUMNS if c != "rowkey"]
    state = writes.select("rowkey", "eff", *order,
                          *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in fields],
                          F.last(F.when(F.col("status").isNotNull(), F.col("eff")), ignorenulls=True)
                          .over(w).alias("status_since"))
    wo = Window.partitionBy("rowkey").orderBy(*order)
    state = (state.withColumn("_next_eff", F.lead("eff").over(wo))
             .withColumn("_prev_code", F.lag("code").over(wo))
             .withColumn("_moved", F.when(~F.col("code").eqNullSafe(F.col("_prev_code")), F.col("eff"))))
    state = state.withColumn("code_since", F.last("_moved", ignorenulls=True).over(w))
    # The last write of each effective batch is the state in force from that batch.
    last = state.where(F.col("_next_eff").isNull() | (F.col("_next_eff") != F.col("eff")))
    wv = Window.partitionBy("rowkey").orderBy("eff")
    return last.select("rowkey", *fields, F.col("eff").alias("valid_from"),
                       F.lead("eff").over(wv).alias("valid_to"),
                       *[F.coalesce(c, F.lit(BEFORE_ALL)).alias(c) for c in ("status_since", "code_since")])


def code_epochs(versions: DataFrame) -> DataFrame:
    """Per code, the numbered batch ranges ``[e_start, e_end)`` between consecutive rule changes."""
    coded = versions.where(F.col("code").isNotNull())
    bounds = (coded.select("code", F.col("valid_from").alias("b"))
              .unionByName(coded.where(F.col("valid_to").isNotNull()).select("code", F.col("valid_to").alias("b")))
              .distinct())
    w = Window.partitionBy("code").orderBy("b")
    return bounds.select("code", F.col("b").alias("e_start"), F.lead("b").over(w).alias("e_end"),
                         F.row_number().over(w).alias("e_number"))


def armed_candidates(versions: DataFrame) -> DataFrame:
    """Rule row versions armed by their writes, per code epoch, thresholds typed.

    Columns: ``code, e_start, e_end, rowkey, status_since, code_since`` and
    thresholds. A version starts and ends at epoch borders, so the numbers
    of its first and last epoch give all epochs between, without comparing ranges.
    """
    epochs = code_epochs(versions)
    first = epochs.select("code", F.col("e_start").alias("valid_from"), F.col("e_number").alias("first"))
    last = epochs.select("code", F.col("e_end").alias("valid_to"), F.col("e_number").alias("last"))
    armed = versions.where((F.col("status") == F.lit(ARMED)) & F.col("code").isNotNull())
    spans = armed.join(first, ["code", "valid_from"]).join(
        last.withColumnRenamed("code", "l_code").withColumnRenamed("valid_to", "l_valid_to"),
        (F.col("code") == F.col("l_code")) & F.col("valid_to").eqNullSafe(F.col("l_valid_to")))
    spans = spans.withColumn("e_number", F.explode(F.sequence("first", "last")))
    return spans.join(epochs, ["code", "e_number"]).select(
        "code", "e_start", "e_end", "rowkey", "status_since", "code_since",
        *[decimal_text(F.col(t)).alias(t) for t in THRESHOLDS])


def _in_epoch(batch, start, end):
    return (batch >= start) & (end.isNull() | (batch < end))


def timed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that take part in the alert loop (time non-null) with trade key and batch."""
    return with_trade_key(ticks.where(F.col("time").isNotNull()))


def in_force(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``rules`` in force at every batch with a tick of their code.

    ``rules`` has one or more rows per code epoch (``code, e_start, e_end``);
    ``batch_id`` is added to them. A window over a code's distinct batches
    and epoch starts finds the epoch of each batch, so its size follows the clock, not the ticks.
    """
    epochs = rules.select("code", "e_start", "e_end").distinct()
    batches = ticks.select("code", "batch_id").distinct().join(rules.select("code").distinct(), "code", "left_semi")
    marks = batches.select("code", "batch_id", F.lit(None).cast("struct<e_start:bigint,e_end:bigint>").alias("epoch")).unionAll(
        epochs.select("code", F.col("e_start").alias("batch_id"), F.struct("e_start", "e_end").alias("epoch")))
    w = Window.partitionBy("code").orderBy("batch_id", F.col("epoch").isNull())
    found = (marks.withColumn("latest", F.last("epoch", ignorenulls=True).over(w)).where(F.col("epoch").isNull())
             .select("code", "batch_id", "latest.e_start", "latest.e_end")
             .where(_in_epoch(F.col("batch_id"), F.col("e_start"), F.col("e_end"))))
    return found.drop("e_end").join(rules, ["code", "e_start"])


def match_pairs(ticks: DataFrame, candidates: DataFrame, copies: bool = False) -> DataFrame:
    """Every (tick, armed rule version) pair of a code epoch where the tick passes a test.

    Columns: the tick's ``MATCH_COLUMNS`` (``reason`` against that version)
    plus ``ingest_ts``, ``e_start`` and ``rule_rowkey``. Each tick meets only the rows of its own code and batch.
    With ``copies`` the ticks may hold records more than once; copies are dropped from the matches, which are fewer.
    """
    ticks = ticks.join(candidates.select("code").distinct(), "code", "left_semi")
    rows = in_force(ticks, candidates).select("code", "batch_id", "e_start", F.col("rowkey").alias("rule_rowkey"), *THRESHOLDS)
    matched = ticks.join(rows, ["code", "batch_id"]).withColumn("reason", alert_reason()).where(F.col("reason").isNotNull())
    return ((matched.distinct() if copies else matched)
            .select(*with_late(ticks, MATCH_COLUMNS), "ingest_ts", "e_start", "rule_rowkey"))


def first_matches(pairs: DataFrame) -> DataFrame:
    """Per (code, epoch, rule row): the first batch of the epoch with a passing tick.

    A grouped minimum with a map-side phase, so a hot code's pairs are reduced
    where they are produced.
    """
    return pairs.groupBy("code", "e_start", "rule_rowkey").agg(F.min("batch_id").alias("first_match"))


FIRING_SCHEMA = "code string, fire_batch bigint, e_start bigint, rule_rowkey string, disarmed string"


#: Epochs of a code that one row holds while they are taken in order.
STRETCH = 1000


def _step(last, epoch):
    """The rows armed in ``epoch`` that no firing up to ``last`` disarmed, and the one that is the rule."""
    alive = F.filter(epoch["rows"], lambda r: r["since"] > last)
    return alive, F.get(alive, F.lit(0))


def _stretch_starts(stretches: DataFrame) -> DataFrame:
    """Each stretch of a code with the code's last firing before it: ``code, stretch, last``.

    How a stretch ends depends on that firing only through the rows it disarmed, so a stretch has one outcome for each
    instant at which such a row was armed. The outcomes are worked out side by side and then looked up in order.
    """
    def outcome(start):
        def fire(last, epoch):
            return F.coalesce(_step(last, epoch)[1]["first_match"], last)
        return F.struct(start.alias("start"), F.aggregate("epochs", start, fire).alias("end"))

    armed = F.transform(F.flatten(F.transform("epochs", lambda e: e["rows"])), lambda r: r["since"])
    before = F.filter(armed, lambda since: since < F.col("epochs")[0]["e_start"])
    starts = F.array_distinct(F.concat(F.array(F.lit(NO_FIRING).cast("bigint")), before))
    known = stretches.select("code", F.struct("stretch", F.transform(starts, outcome).alias("outcomes")).alias("s"))
    codes = known.groupBy("code").agg(F.sort_array(F.collect_list("s")).alias("stretches"))

    def follow(done, stretch):
        found = F.array_max(F.filter(stretch["outcomes"], lambda o: o["start"] <= done["last"]))
        last = F.when(found["end"] == found["start"], done["last"]).otherwise(found["end"])
        here = F.struct(stretch["stretch"].alias("stretch"), done["last"].alias("last"))
        return F.struct(last.alias("last"), F.concat(done["starts"], F.array(here)).alias("starts"))

    none = F.struct(F.lit(NO_FIRING).cast("bigint").alias("last"), F.array().cast("array<struct<stretch:int,last:bigint>>").alias("starts"))
    return codes.select("code", F.explode(F.aggregate("stretches", none, follow)["starts"]).alias("s")).select("code", "s.*")


def _fold_epochs(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Firings (``FIRING_SCHEMA``) of every code, from its epochs with a match taken in order.

    In an epoch the rows armed since the code's last firing are alive, and the
    one with the greatest key is the rule. If that rule has a match, the code
    fires at the first and all alive rows are disarmed. A long history is cut into
    stretches, which different tasks work on.
    """
    rows = (candidates.join(matches.select("code", "e_start").distinct(), ["code", "e_start"], "left_semi")
            .join(matches.withColumnRenamed("rule_rowkey", "rowkey"), ["code", "e_start", "rowkey"], "left"))
    entry = F.struct("rowkey", F.greatest("status_since", "code_since").alias("since"), "first_match")
    epochs = rows.groupBy("code", "e_start").agg(F.sort_array(F.collect_list(entry), asc=False).alias("rows"))
    number = F.row_number().over(Window.partitionBy("code").orderBy("e_start"))
    stretches = materialize(epochs.withColumn("stretch", F.floor((number - 1) / STRETCH).cast("int")).groupBy("code", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("e_start", "rows"))).alias("epochs")))
    if stretches.where("stretch > 0").isEmpty():
        started = stretches.withColumn("last", F.lit(NO_FIRING).cast("bigint"))
    else:
        started = stretches.join(_stretch_starts(stretches), ["code", "stretch"])

    def step(done, epoch):
        alive, rule = _step(done["last"], epoch)
        firing = F.struct(rule["first_match"].alias("fire_batch"), epoch["e_start"].alias("e_start"),
                          rule["rowkey"].alias("rule_rowkey"), F.transform(alive, lambda r: r["rowkey"]).alias("disarmed"))
        return F.when(rule["first_match"].isNull(), done).otherwise(
            F.struct(rule["first_match"].alias("last"), F.concat(done["firings"], F.array(firing)).alias("firings")))

    kind = "array<struct<fire_batch:bigint,e_start:bigint,rule_rowkey:string,disarmed:array<string>>>"
    start = F.struct(F.col("last"), F.array().cast(kind).alias("firings"))
    firings = started.select(
        "code", F.explode(F.aggregate("epochs", start, step)["firings"]).alias("f"))
    return firings.select("code", "f.fire_batch", "f.e_start", "f.rule_rowkey", F.explode("f.disarmed").alias("disarmed"))


def resolve_firings(candidates: DataFrame, matches: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Firing batches per code and the rows each firing disarms (``FIRING_SCHEMA``).

    ``prior`` has firings already made, e.g. by earlier micro-batches of a
    stream; rows disarmed by them stay so until their status is written again.

    A row that an edit moved to another code may have been disarmed under its
    old one. Such rows are taken out once that firing is known, and the codes
    are folded again, until no more rows are found. Each pass settles one
    more move, so there are as many passes as disarmed rows pass on in a chain.
    """
    if prior is not None:
        held = prior.groupBy(F.col("disarmed").alias("rowkey")).agg(F.max("fire_batch").alias("held"))
        candidates = candidates.join(held, "rowkey", "left").where(
            F.col("held").isNull() | (F.col("status_since") > F.col("held"))).drop("held")
    moved = candidates.where("code_since > status_since").select("code", "e_start", "rowkey", "status_since", "code_since")
    if moved.isEmpty():
        return _fold_epochs(candidates, matches)
    matches, armed, known = materialize(matches), candidates, None
    while True:
        firings = materialize(_fold_epochs(armed, matches))
        spent = moved.join(firings.select(F.col("disarmed").alias("rowkey"), "fire_batch"), "rowkey").where(
            "status_since <= fire_batch and fire_batch < code_since").select("code", "e_start", "rowkey").distinct()
        spent = materialize(spent)
        found = spent.agg(F.count("*"), F.sum(F.xxhash64(*spent.columns).cast("decimal(38,0)"))).first()
        if found == known or (known is None and not found[0]):
            return firings
        armed, known = candidates.join(spent, ["code", "e_start", "rowkey"], "left_anti"), found


def fired_alerts(pairs: DataFrame, firings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ticks that fire: the match pairs of each firing batch against that batch's indexed rule.

    ``keep`` names further columns of the pairs.
    """
    fires = firings.select("code", "rule_rowkey", F.col("fire_batch").alias("batch_id")).distinct()
    return pairs.join(fires, ["code", "rule_rowkey", "batch_id"], "left_semi").select(*with_late(pairs, MATCH_COLUMNS), *keep)


def last_firings(firings: DataFrame) -> DataFrame:
    """Of all firings, each code's last disarm of each row: what later batches need to know."""
    rest = ["fire_batch", "e_start", "rule_rowkey"]
    return firings.groupBy("code", "disarmed").agg(F.max(F.struct(*rest)).alias("f")).select(
        "code", *[f"f.{c}" for c in rest], "disarmed")


def disarm_order(fire_batch):
    """A disarm at batch M sits after edits landing before M's start and before later ones."""
    return write_order(0, fire_batch * F.lit(_MICROS), F.lit(0))


def rule_changes(rules: DataFrame, edits: DataFrame, firings: DataFrame) -> DataFrame:
    """Every write to the rule table (base rows, edits and disarms), with its place in time in ``_order``."""
    base = rules.select(*RULE_COLUMNS, base_order().alias("_order"))
    changes = edit_changes(edits).select(*RULE_COLUMNS, edit_order().alias("_order"))
    nulls = [F.lit(None).cast("string").alias(c) for c in RULE_COLUMNS if c not in ("rowkey", "status")]
    disarms = firings.select(F.col("disarmed").alias("rowkey"), F.lit(FIRED).alias("status"), *nulls,
                             disarm_order(F.col("fire_batch")).alias("_order"))
    return base.unionByName(changes).unionByName(disarms)


def rules_with_disarms(rules: DataFrame, edits: DataFrame, firings: DataFrame) -> DataFrame:
    """The rule table after all edits and every disarm, each in its place in time."""
    return merge_rules(rule_changes(rules, edits, firings))


class Replay:
    """One replay of the alert loop over decoded ticks, rules and edits.

    ``candidates``, ``pairs``, ``firings`` and ``fired`` are DataFrames; ``ticks_read`` are the ticks as given. The
    rule-side tables (row versions and armed candidates) are small and feed
    several branches of the plan, and the match pairs (bounded by the matching
    ticks, not all ticks) feed both the firing search and the fired rows, so all
    three are persisted for the life of the replay; ``release`` drops them. The
    ticks are read twice, so they should come from a table or a cache.

    ``prior`` has the firings of earlier runs (``last_firings``), when the ticks
    come in parts. Parts may be cut anywhere: further ticks of the batch in which a code last
    fired are tested against the rule that fired. Ticks of batches before
    that one come too late and fire nothing.

    ``copies`` tells that the ticks may hold records more than once.
    """

    def __init__(self, ticks: DataFrame, rules: DataFrame, edits: DataFrame,
                 prior: DataFrame | None = None, candidates: DataFrame | None = None, copies: bool = False):
        self.ticks_read = ticks
        self.ticks = timed_ticks(ticks)
        self.rules = rules
        self.edits = edits
        self.prior = prior
        self._own_candidates = candidates is None
        if candidates is None:
            self.versions = rule_versions(rules, edits).persist()
            candidates = armed_candidates(self.versions).persist()
        self.candidates = candidates
        self.pairs = match_pairs(self.ticks, self.candidates, copies).persist()

    @cached_property
    def firings(self) -> DataFrame:
        """The firings that these ticks add (``FIRING_SCHEMA``)."""
        if self.prior is None:
            return resolve_firings(self.candidates, first_matches(self.pairs))
        last = self.prior.groupBy("code").agg(F.max("fire_batch").alias("last"))
        later = self.pairs.join(last, "code", "left").where(F.col("last").isNull() | (F.col("batch_id") > F.col("last")))
        return resolve_firings(self.candidates, first_matches(later), self.prior)

    @property
    def fired(self) -> DataFrame:
        return self.fired_by(self.firings)

    def fired_by(self, firings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The ticks that fire in ``firings`` or belong to the batch in which their code last fired before."""
        if self.prior is not None:
            last = self.prior.groupBy("code").agg(F.max("fire_batch").alias("fire_batch"))
            firings = firings.unionByName(self.prior.join(last, ["code", "fire_batch"], "left_semi"))
        return fired_alerts(self.pairs, firings, keep)

    def rules_after(self) -> DataFrame:
        return rules_with_disarms(self.rules, self.edits, self.firings)

    def history(self) -> DataFrame:
        return rule_history(rule_changes(self.rules, self.edits, self.firings))

    def release(self) -> None:
        self.pairs.unpersist()
        if self._own_candidates:
            self.candidates.unpersist()
            self.versions.unpersist()


class RuleTimeline:
    """Armed rule candidates over time, re-read from the rule and edit tables on demand.

    A long-running job calls ``candidates()`` at the start of every batch.
    The tables' files are listed each time (names, modification times and
    lengths: a table rewritten in place is noticed too), and the timeline is
    rebuilt (and kept in memory) only when they changed, so idle rule tables
    cost a file listing per batch instead of a rebuild.
    """

    def __init__(self, spark, rules_path: str, edits_path: str):
        self.spark = spark
        self.rules_path = rules_path
        self.edits_path = edits_path
        self._key = None
        self._candidates = None
        self.rules = None
        self.edits = None

    def _listing(self) -> tuple:
        """(file, modification time, length) of every file of both tables: changes on any rewrite."""
        files = (self.spark.read.format("binaryFile").load([self.rules_path, self.edits_path])
                 .select("path", "modificationTime", "length").collect())
        return tuple(sorted((r["path"], str(r["modificationTime"]), r["length"]) for r in files))

    def candidates(self) -> DataFrame:
        key = self._listing()
        rules = self.spark.read.parquet(self.rules_path)
        edits = self.spark.read.parquet(self.edits_path)
        if key != self._key:
            if self._candidates is not None:
                self._candidates.unpersist()
            self._candidates = armed_candidates(rule_versions(rules, edits)).persist()
            self._key, self.rules, self.edits = key, rules, edits
        return self._candidates


def rule_refresh(ticks: DataFrame, candidates: DataFrame) -> DataFrame:
    """The indexed rule each batch uses, from the armed rows over time (``armed_candidates``).

    Disarms are not applied. One row per (batch_id, code) with a tick of the
    code in the batch and an indexed rule: ``batch_id, code, rule_rowkey`` and thresholds.
    """
    best = F.max(F.struct("rowkey", *THRESHOLDS)).alias("best")
    index = candidates.groupBy("code", "e_start", "e_end").agg(best)
    return in_force(ticks.withColumn("batch_id", batch_id(F.col("ingest_ts"))), index).select(
        "batch_id", "code", F.col("best.rowkey").alias("rule_rowkey"), *[F.col("best." + t).alias(t) for t in THRESHOLDS])
