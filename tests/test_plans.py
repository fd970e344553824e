"""Physical plans: pushdown, pruning, one parse, no row-at-a-time Python."""

from __future__ import annotations

from meterline.operators import usage as U
from meterline.plans import bills, records, stages
from meterline.plans.common import usage_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = _plan(bills.bill_lookup_by_id(spark, sf001, [3, 1, 2]))
    assert "PushedFilters: [In(id, [1,2,3])" in plan


def test_classification_reads_only_needed_columns(spark, sf001):
    plan = _plan(U.classify_usage_records(usage_log(spark, sf001)))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "headers" not in scan and "key:" not in scan
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counter_stage_parses_once(spark, sf001):
    plan = _plan(stages.fn_json_int(spark, sf001))
    assert plan.count("from_json") == 1


def test_record_reports_stay_in_the_jvm(spark, sf001):
    for df in (records.offset_gap_report(spark, sf001),
               records.key_skew_report(spark, sf001),
               records.producer_retry_duplicates(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_object_end_is_one_pattern_for_plain_records(spark):
    """Made-up texts for the test; searching each for single braces took a fifth of the parsing."""
    whole = {'{"a": 1}': True, ' {"a": "x"} \t\r\n': True, '{"a": {"b": [1]}}': True, '{"a": "}{"}': True,
             '{"a": 1} x': False, '{"a": 1}{"b": 2}': False, '{"a": 1} {': False, '{"a": 1}\f': False,
             '{"a": {"b": 1}} x': False, '{"a": {}} {}': False, "}{": False, "": False, None: None}
    texts = spark.createDataFrame([(t,) for t in whole], "text string")
    ends = texts.select("text", U.single_object_end(texts.text).alias("whole"))
    assert dict(map(tuple, ends.collect())) == whole
    assert "instr(" not in _plan(ends) and "locate(" not in _plan(ends)
