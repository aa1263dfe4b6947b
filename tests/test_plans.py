"""Plan shapes: the work stays in the JVM, rules are broadcast, top-k is
limited before its shuffle, and scans read only the columns they need."""

import pytest

from shopwire.plans import changes, logs, payments


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    payments.pay_interval_join,
    payments.reconcile_outcomes,
    logs.new_visitor_repair,
    logs.log_topic_records,
    changes.route_as_of,
    changes.rule_projection,
    changes.dim_upsert,
]


@pytest.mark.parametrize("query", BATCH, ids=lambda q: q.__name__)
def test_no_python_in_batch_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_rules_are_broadcast(spark, sf001):
    text = plan(changes.route_as_of(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_top_devices_limit_before_shuffle(spark, sf001):
    df = logs.top_devices_by_day(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_reads_needed_columns_only(spark, sf001):
    text = plan(logs.top_devices_by_day(spark, sf001))
    assert "ReadSchema: struct<value:string>" in text or "struct<value:string>" in text
    scan = plan(payments.pay_filter(spark, sf001))
    assert "struct<path:string,line_no:bigint,line:string>" in scan


def test_interval_join_is_keyed_by_transaction_and_time(spark, sf001):
    text = plan(payments.pay_interval_join(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
