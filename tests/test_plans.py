"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from plantflow.kinds import HEAT_EXCHANGER
from plantflow.plans import analytics, ingest, load, monitoring, quality


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _nodes(plan: str, name: str) -> int:
    """How many operators of a kind the plan has (its numbered detail sections)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def _broadcast_parts(plan: str) -> list[str]:
    """The part of the plan's tree below each broadcast."""
    tree = plan.split("\n\n")[0].splitlines()
    depths = [re.search(r"[+:]- |$", line).start() for line in tree]
    parts = []
    for i, line in enumerate(tree):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(tree)) if depths[j] <= depths[i]), len(tree))
            parts.append("\n".join(tree[i + 1 : end]))
    return parts


def test_decode_is_narrow_and_reads_each_payload_once(spark, small_dir):
    plan = _plan(ingest.hx_payload_check(spark, small_dir))
    assert "Exchange" not in plan
    assert _nodes(plan, "ArrowEvalPython") == 1


def test_filter_on_decoded_fields_does_not_read_twice(spark, small_dir):
    plan = _plan(ingest.hx_conform(spark, small_dir))
    assert _nodes(plan, "ArrowEvalPython") == 1


def test_decode_prunes_columns(spark, small_dir):
    plan = _plan(ingest.hx_payload_check(spark, small_dir))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_unique_readings_shuffle_once_after_partial_aggregate(spark, small_dir):
    plan = _plan(ingest.hx_unique_readings(spark, small_dir))
    assert _nodes(plan, "Exchange") == 1
    assert re.search(r"Arguments: hashpartitioning\(uuid#\d+, timestamp#\d+L", plan)
    assert "partial_min" in plan


def test_unit_scan_pushes_filters_to_parquet(spark, small_dir):
    plan = _plan(analytics.stored_readings_scan(spark, small_dir, unit="u", start_ms=10, end_ms=20))
    assert "EqualTo(uuid,u)" in plan
    assert "GreaterThanOrEqual(timestamp,10)" in plan and "LessThan(timestamp,20)" in plan


def test_table_reads_only_the_touched_days(spark, small_dir):
    table = load.working_table(spark, small_dir, HEAT_EXCHANGER, "plan-days")
    plan = _plan(table.read_days(spark, [20500, 20501]))
    assert re.search(r"PartitionFilters: \[.*day#\d+L IN \(20500,20501\)", plan)


def test_unit_statistics_are_broadcast_after_a_size_check(spark, small_dir):
    plan = _plan(quality.measure_zscores(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_top_units_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(monitoring.top_units(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_consumer_lag_reads_messages_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(monitoring.consumer_lag(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("hx_messages.parquet") <= 1 or "ReusedExchange" in plan


def test_rejected_messages_broadcast_no_batch_of_readings(spark, small_dir):
    plan = _plan(load.rejected_messages(spark, small_dir))
    assert "SortMergeJoin" in plan
    assert not [part for part in _broadcast_parts(plan) if re.search("ArrowEvalPython|Join", part)]


def test_rejected_messages_read_the_topics_before_the_table(spark, small_dir):
    plan = _plan(load.rejected_messages(spark, small_dir))
    assert "_messages.parquet" not in plan


def test_messages_are_matched_with_contested_keys_only(spark, small_dir):
    plan = _plan(load.table_load(spark, small_dir, HEAT_EXCHANGER).rejected)
    assert _nodes(plan, "SortMergeJoin") == 1 and _nodes(plan, "InMemoryTableScan") == 1
    assert re.search(r"Condition : .*stored.*arrivals#\d+L = 1", plan)


def test_stored_keys_are_matched_in_one_join(spark, small_dir):
    table = load.working_table(spark, small_dir, HEAT_EXCHANGER, "plan-known")
    plan = _plan(load.known_keys(table.read(spark), ingest.hx_unique_readings(spark, small_dir)))
    assert len(re.findall(r"^\(\d+\) \w+Join\b", plan, flags=re.M)) == 1
    assert _nodes(plan, "ArrowEvalPython") == 1


def test_loads_cache_only_the_columns_they_use(spark, small_dir):
    classified = load.table_load(spark, small_dir, HEAT_EXCHANGER).classified
    assert not {"key", "status", "payload_bytes", "trailing_bytes"} & set(classified.columns)
