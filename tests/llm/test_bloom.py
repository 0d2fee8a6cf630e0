import pyarrow as pa
import pytest

from geocloak.llm import bloom, tables
from tests.llm.made_up import sort_rows, table


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        df, keys_df, ["id"], 20_000
    )
    assert candidates_df.filter("id % 10 = 0").count() == 20_000
    assert candidates_df.count() < 20_000 + 180_000 // 100
    assert candidates_df.count() + unmatched_df.count() == 200_000
    for split_df in (candidates_df, unmatched_df):
        assert (
            "Exchange hashpartitioning"
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )


def test_no_false_negatives_at_max_filter_size(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 16)
    candidates_df, _ = bloom.split_by_bloom_filter(
        spark.range(1 << 16), spark.range(1 << 14), ["id"], 1 << 14
    )
    assert candidates_df.filter(f"id < {1 << 14}").count() == 1 << 14
    assert candidates_df.filter(f"id >= {1 << 14}").count() / (
        3 << 14
    ) == pytest.approx(1 / 7, abs=0.02)


@pytest.mark.parametrize("how", ["inner", "semi", "anti", "left"])
@pytest.mark.parametrize("max_keys", [0, bloom.MAX_KEYS])
def test_join_above_broadcast_threshold_matches_regular_join(
    spark, monkeypatch, how, max_keys
):
    """Cover null, duplicate and type-mismatched join keys, and a name collision with an internal filter column."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(bloom, "MAX_KEYS", max_keys)
    wide_rows = [(str(n), n % 50 or None, n % 3) for n in range(300)]
    wide_df = table(
        spark, wide_rows, _block=pa.string(), id=pa.int32(), part=pa.int64()
    )
    narrow_rows = [(n % 20 or None, n % 2, n) for n in range(30)] + [(1 << 40, 0, 0)]
    narrow_df = table(spark, narrow_rows, id=pa.int64(), part=pa.int32(), n=pa.int64())
    for left_df in (wide_df, wide_df.limit(0)):
        actual = tables.join_narrow(left_df, narrow_df, ["id", "part"], how)
        expected = left_df.join(narrow_df, ["id", "part"], how)
        assert actual.dtypes == expected.dtypes
        assert sort_rows(actual.collect()) == sort_rows(expected.collect())
