"""Named queries over a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``tick_messages``, ``tick_captures`` (a relayed feed), ``alert_rules``,
``rule_edits`` and ``text_lines``, and returns a DataFrame. Queries that stand for a job writing
a table run that job into a fresh folder under the session's checkpoint root
and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import alerts as A
from tickwatch.operators import decode as D
from tickwatch.operators import rules as R
from tickwatch.operators import stores as S
from tickwatch.operators.audit import feed_audit as audit_feed
from tickwatch.operators.backtest import rule_backtest as backtest_rules
from tickwatch.operators.corrections import judge_alerts, received_ticks
from tickwatch.operators.followup import followup
from tickwatch.operators.suggestions import rule_suggestions as suggest_rules
from tickwatch.operators.words import word_count as count_words
from tickwatch.plans import jobs
from tickwatch.plans.replay import Replay
from tickwatch.plans.trade_history import TradeHistory
from tickwatch.schemas import RECORD_ID, THRESHOLDS, TICK_COLUMNS
from tickwatch.session import materialize, new_work_dir
from tickwatch.sources.tables import (CAPTURES, EDITS, MESSAGES, RULES, TEXT_LINES, read_edits, read_messages,
                                      read_rules, read_text_lines, table_path)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of the folder's ``tick_messages`` table."""
    return read_messages(spark, table_path(data_dir, MESSAGES))


def captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the relayed feed, with their time of receipt."""
    return read_messages(spark, table_path(data_dir, CAPTURES))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rule table (text fields)."""
    return read_rules(spark, table_path(data_dir, RULES))


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule change rows."""
    return read_edits(spark, table_path(data_dir, EDITS))


def ticks(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded ticks; with ``distinct=False`` records repeated whole stay repeated."""
    return D.tick_decode(messages(spark, data_dir), distinct)


def index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One armed rule per code, thresholds as decimals."""
    return R.rule_index(R.armed_rules(rules(spark, data_dir)))


# Decoding -----------------------------------------------------------------

def tick_decode(spark, data_dir):
    """Decoded ticks, one per distinct broker record."""
    return ticks(spark, data_dir)


def tick_rejects(spark, data_dir):
    """Records that do not decode, with payload text and reason, written to a quarantine table."""
    return jobs.quarantine_rejects(spark, messages(spark, data_dir), new_work_dir(spark, "rejects"))


def message_payload(spark, data_dir):
    """Every broker record's identity and payload text, key dropped, repeats kept."""
    return D.message_payload(messages(spark, data_dir))


def message_split(spark, data_dir):
    """Space-separated tokens of each distinct record's payload, with their positions."""
    return D.message_split(messages(spark, data_dir))


def arrival_key(spark, data_dir):
    """Each decoded tick keyed by code and arrival second."""
    return S.arrival_keyed(ticks(spark, data_dir))


def trade_key(spark, data_dir):
    """Each decoded tick with a time, keyed by code, delivery date and its own time."""
    return S.trade_keyed(ticks(spark, data_dir))


def traded_filter(spark, data_dir):
    """Decoded ticks with strictly positive lots."""
    return S.traded_filter(ticks(spark, data_dir)).select(*TICK_COLUMNS)


# Keyed stores -------------------------------------------------------------

def keyed_merge(spark, data_dir):
    """Ticks with a time merged per trade key, latest non-null field winning, no volume filter."""
    return S.keyed_trade_merge(ticks(spark, data_dir, distinct=False))


def arrival_log(spark, data_dir):
    """The arrivals table (every tick by arrival key), written and read back."""
    return jobs.store_arrivals(spark, messages(spark, data_dir), new_work_dir(spark, "arrivals"))


def traded_tick_upsert(spark, data_dir):
    """The trades table (traded ticks by trade key), written and read back."""
    return jobs.store_trades(spark, messages(spark, data_dir), new_work_dir(spark, "trades"))


def arrival_marker(spark, data_dir):
    """One marker per arrival key, written to an arrivals table and read back."""
    return jobs.store_markers(spark, messages(spark, data_dir), new_work_dir(spark, "arrivals"))


def tick_cells(spark, data_dir):
    """The trades table as keyed-store cells with text values."""
    return S.tick_cells(S.traded_tick_upsert(ticks(spark, data_dir, distinct=False)))


def trade_compaction(spark, data_dir):
    """Trade writes as per-date change files, compacted into one table partitioned by trade date."""
    root = new_work_dir(spark, "compaction")
    changes = jobs.write_trade_changes(messages(spark, data_dir), root + "/changes")
    out = jobs.compact_trade_changes(spark, changes, root + "/trades")
    return out.select("trade_date", *S.STORE_COLUMNS)


# Rules --------------------------------------------------------------------

def rule_scan(spark, data_dir):
    """All rule rows with thresholds as decimals."""
    return R.rule_scan(rules(spark, data_dir))


def armed_rules(spark, data_dir):
    """Rule rows whose status is exactly '2'."""
    return R.armed_rules(rules(spark, data_dir))


def rule_index(spark, data_dir):
    """One armed rule per code: the row with the greatest row key."""
    return index(spark, data_dir)


def armed_rule_count(spark, data_dir):
    """Number of armed rule rows."""
    return R.armed_rule_count(rules(spark, data_dir))


def rule_upsert(spark, data_dir):
    """The rule table with all edits applied, written and read back."""
    return jobs.upsert_rules(spark, rules(spark, data_dir), edits(spark, data_dir),
                             new_work_dir(spark, "rules"))


# Matching -----------------------------------------------------------------

def rule_lookup(spark, data_dir):
    """Decoded ticks with the rowkey of their code's indexed rule."""
    return A.rule_lookup(ticks(spark, data_dir), index(spark, data_dir)).select(
        *RECORD_ID, "code", "close", "pct_change", "turnover_rate", "lots", "rule_rowkey")


def _single(reason):
    def query(spark, data_dir):
        return A.single_test(ticks(spark, data_dir), index(spark, data_dir), reason)
    query.__name__ = f"alert_{reason}"
    query.__doc__ = f"Ticks passing the {reason} test against their code's rule."
    return query


alert_price_high = _single("price_high")
alert_price_low = _single("price_low")
alert_rise = _single("rise")
alert_fall = _single("fall")
alert_turnover = _single("turnover")


def alert_matches(spark, data_dir):
    """Ticks with a time that pass a test against their code's rule, with the first reason."""
    return A.alert_matches(ticks(spark, data_dir), index(spark, data_dir))


def tick_alert_flags(spark, data_dir):
    """Every decoded tick with its alert reason or null."""
    return A.tick_alert_flags(ticks(spark, data_dir), index(spark, data_dir))


def alerts_fired(spark, data_dir):
    """Fire-then-disarm over unedited rules. The matches (a small share of the ticks)
    are materialized once, since the first-batch search and the fired rows both read them."""
    return A.first_batch_fires(materialize(alert_matches(spark, data_dir)))


def alert_results(spark, data_dir):
    """One alert row per fired trade key, written and read back."""
    path = new_work_dir(spark, "alerts")
    jobs.write_table(A.alert_results(alerts_fired(spark, data_dir)), path)
    return spark.read.parquet(path)


def alert_lines(spark, data_dir):
    """One ``code--price`` line per fired tick, also written as text files."""
    lines = materialize(A.alert_lines(alerts_fired(spark, data_dir)))
    jobs.write_lines(lines.select("line"), new_work_dir(spark, "alert_lines"))
    return lines


def rule_disarm(spark, data_dir):
    """The rule table after disarming every armed row of each fired code (change rows written)."""
    fired = alerts_fired(spark, data_dir).select("code")
    return jobs.disarm_rules(spark, rules(spark, data_dir), fired, new_work_dir(spark, "disarms"))


# Replay with edits --------------------------------------------------------

def _replayed(spark, data_dir, name, result, decode=ticks):
    """Run a replay, write ``result(replay)`` to a job folder, release the replay's cache, read back.

    The decoded ticks are a table of their own, so that each payload is parsed once.
    """
    decoded = spark.read.parquet(jobs.write_table(decode(spark, data_dir), new_work_dir(spark, "ticks")))
    replay = Replay(decoded, rules(spark, data_dir), edits(spark, data_dir))
    try:
        path = jobs.write_table(result(replay), new_work_dir(spark, name))
    finally:
        replay.release()
    return spark.read.parquet(path)


def alert_replay(spark, data_dir):
    """Every alert fired by the batch-by-batch loop with edits and disarms in force."""
    return _replayed(spark, data_dir, "alert_replay", lambda r: r.fired)


def rules_after_replay(spark, data_dir):
    """The rule table the replayed loop leaves: all edits and every disarm."""
    return _replayed(spark, data_dir, "rules_after_replay", lambda r: r.rules_after())


def alert_followup(spark, data_dir, horizon_minutes=30):
    """For every fired alert, how many ticks of its code followed within the horizon and where the price went."""
    return _replayed(spark, data_dir, "alert_followup", lambda replay: followup(
        materialize(replay.fired_by(replay.firings, keep=("ingest_ts",))), replay.ticks_read, horizon_minutes))


def alert_corrections(spark, data_dir):
    """For every alert of the relayed feed, whether it still holds after the feed's later corrections."""
    def judged(replay):
        limits = replay.candidates.select("code", "e_start", F.col("rowkey").alias("rule_rowkey"), *THRESHOLDS)
        fired = replay.fired_by(replay.firings, keep=("e_start", "rule_rowkey"))
        return judge_alerts(materialize(fired.join(limits, ["code", "e_start", "rule_rowkey"])), replay.ticks_read)

    return _replayed(spark, data_dir, "alert_corrections", judged, lambda *source: received_ticks(captures(*source)))


def rule_backtest(spark, data_dir):
    """How often and when each stored rule would have been breached over the whole feed."""
    return backtest_rules(ticks(spark, data_dir), R.rule_scan(rules(spark, data_dir)))


def rule_history(spark, data_dir):
    """Every version of every rule: when it held, and whether an edit or a fired alert made it."""
    return _replayed(spark, data_dir, "rule_history", lambda replay: replay.history())


def rule_suggestions(spark, data_dir, days=1):
    """For every instrument the tightest limits that would have alerted on at most ``days`` days."""
    return suggest_rules(ticks(spark, data_dir), days)


# Reports ------------------------------------------------------------------

def feed_audit(spark, data_dir):
    """Per broker partition: records lost, read twice, sent again and undecodable."""
    return audit_feed(messages(spark, data_dir))


def trade_bars(spark, data_dir, minutes=30):
    """Price bars of the stored trades; trades without a usable time are put in quarantine."""
    return jobs.build_bars(spark, messages(spark, data_dir), new_work_dir(spark, "bars"), minutes)


def trade_store_compacted_merge(spark, data_dir, as_of="2025-06-13 06:30:00Z"):
    """The trades of the relayed feed as they stood at ``as_of``.

    Change files are kept by the date of their receipt. The first days are compacted, then compacted again with
    the days after them, and the last days are read as they came.
    """
    root = new_work_dir(spark, "trade_history")
    folders = jobs.write_receipts(spark, captures(spark, data_dir), root + "/changes")
    history = TradeHistory(spark, root)
    third = -(-len(folders) // 3)
    for start in range(0, len(folders), third):
        history.add(folders[start:start + third])
        if start + third < len(folders):
            history.compact()
    return history.as_of(F.lit(as_of).cast("timestamp"))


# Text ---------------------------------------------------------------------

def word_count(spark, data_dir):
    """Occurrences of each space-separated word over the text lines."""
    return count_words(read_text_lines(spark, table_path(data_dir, TEXT_LINES)))


def word_count_text_sink(spark, data_dir):
    """``(word,count)`` lines written as text files and read back."""
    path = jobs.write_word_counts(read_text_lines(spark, table_path(data_dir, TEXT_LINES)),
                                  new_work_dir(spark, "word_counts"))
    return spark.read.option("lineSep", "\n").text(path)
