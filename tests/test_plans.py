"""Physical-plan checks: broadcasts where promised, no Python in scalar jobs, pruned scans."""

import pytest

from ripple.plans import fruit, income, text, ticks
from tests.oracle import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fruit.cost_broadcast, fruit.cost_suffix_lookup,
                                 fruit.cost_parameter_lookup, fruit.store_hourly_cost])
def test_price_list_is_broadcast(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [income.line_parse, income.range_filter, income.tumbling_sum,
                                 income.count_window_sum, ticks.lateness_classes,
                                 text.batch_word_count, text.token_flat_map])
def test_scalar_work_stays_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(income.range_filter(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
