"""Source settings that can be checked without external systems."""

import pytest

from ripple.sources.kafka import KafkaSettingsError, kafka_stream


@pytest.mark.parametrize("servers, topics, group", [
    ("", ["a"], "g"), ("  ", ["a"], "g"), ("h:9092", [], "g"), ("h:9092", ["a", ""], "g"),
    ("h:9092", ["a"], ""), ("h:9092", ["a"], None),
])
def test_kafka_settings_are_required(spark, servers, topics, group):
    with pytest.raises(KafkaSettingsError):
        kafka_stream(spark, servers, topics, group)


def test_stream_table_reads_a_table_folder(spark):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from ripple.streaming import jobs
    from tests.oracle import assert_same, data_dir, duck
    from ripple.plans import income

    base = tempfile.mkdtemp(prefix="ripple-folder-table-")
    folder = os.path.join(base, "income_lines.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "income_lines.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    got = jobs.run_resumable_totals(spark, base)
    assert assert_same(got, duck(data_dir("sf0.01")), income.RESUMABLE_STORE_TOTALS_SQL) > 0
