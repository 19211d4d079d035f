"""Text jobs against DuckDB reference SQL at sf0.01, plus the laws of the open-ended ones."""

import pytest

from ripple.plans import text
from tests.oracle import assert_same, data_dir, duck

CASES = {
    "batch_word_count": (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    "word_upper_length": (text.word_upper_length, text.WORD_UPPER_LENGTH_SQL),
    "token_flat_map": (text.token_flat_map, text.TOKEN_FLAT_MAP_SQL),
    "long_word_side_output": (text.long_word_side_output, text.LONG_WORD_SIDE_OUTPUT_SQL),
    "word_length_split": (text.word_length_split, text.WORD_LENGTH_SPLIT_SQL),
    "ingestion_time": (text.ingestion_time_long_word_count,
                       text.INGESTION_TIME_LONG_WORD_COUNT_SQL),
    "per_source": (text.word_count_per_source, text.WORD_COUNT_PER_SOURCE_SQL),
    "rebuild": (text.source_text_rebuild, text.SOURCE_TEXT_REBUILD_SQL),
    "totals": (text.text_totals, text.TEXT_TOTALS_SQL),
    "prefixed": (text.prefixed_token_map, text.PREFIXED_TOKEN_MAP_SQL),
    "by_source_files": (text.text_by_source_files, text.TEXT_BY_SOURCE_FILES_SQL),
    "running_totals": (text.running_word_totals, text.RUNNING_WORD_TOTALS_SQL),
}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, con, name):
    fn, sql = CASES[name]
    n = assert_same(fn(spark, data_dir("sf0.01")), con, sql)
    assert n > 0


def test_partition_counts_cover_every_row(spark, con):
    rows = text.partition_record_count(spark, data_dir("sf0.01")).collect()
    tasks = [r.task for r in rows]
    assert len(tasks) == len(set(tasks))
    assert all(r.n > 0 for r in rows)
    assert sum(r.n for r in rows) == con.execute("SELECT count(*) FROM text_lines").fetchone()[0]


def test_heavy_hitters_bounds(spark, con):
    got = {r.word: r.n for r in text.word_heavy_hitters(spark, data_dir("sf0.01")).collect()}
    exact = dict(con.execute(f"SELECT word, count(*) FROM (SELECT unnest("
                             f"{text.SPACE_TOKENS_SQL}) AS word FROM text_lines) "
                             f"GROUP BY word").fetchall())
    total = sum(exact.values())
    for word, n in exact.items():
        if n > 0.001 * total:
            assert word in got
        if n < 0.0009 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.0001 * total
