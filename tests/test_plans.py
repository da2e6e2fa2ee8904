"""Physical plans: the rule lookup is a broadcast join, filters reach the scan, tick-sized work stays in the JVM."""

import contextlib
import io

import pytest

from tickwatch.plans import catalog as C
from tickwatch.plans.replay import armed_candidates, first_matches, match_pairs, resolve_firings, rule_versions, timed_ticks

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rule_lookup_is_a_broadcast_join(spark, sf001):
    text = plan(C.alert_matches(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_status_filter_reaches_the_scan(spark, sf001):
    text = plan(C.armed_rules(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,2)]" in text


@pytest.mark.parametrize("name", ["tick_decode", "alert_matches", "alerts_fired", "keyed_merge", "tick_cells",
                                  "word_count", "rule_upsert"])
def test_no_python_in_tick_sized_plans(spark, sf001, name):
    text = plan(getattr(C, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(C.tick_decode(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_replay_joins_by_equality_in_the_jvm(spark, sf001):
    rules = armed_candidates(rule_versions(C.rules(spark, sf001), C.edits(spark, sf001).limit(0)))
    pairs = match_pairs(timed_ticks(C.ticks(spark, sf001)), rules)
    text = plan(resolve_firings(rules, first_matches(pairs)))
    assert not any(node in text for node in (*PYTHON_NODES, "NestedLoopJoin", "CartesianProduct"))


def test_copies_of_ticks_match_once(spark, odd):
    rules = armed_candidates(rule_versions(C.rules(spark, odd), C.edits(spark, odd))).persist()
    ticks = timed_ticks(C.ticks(spark, odd)).persist()
    once = match_pairs(ticks, rules)
    twice = match_pairs(ticks.unionAll(ticks), rules, copies=True)
    assert once.count() > 0
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
