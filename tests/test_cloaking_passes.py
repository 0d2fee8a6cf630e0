"""Tests for how often the cloaking stream checkpoints a micro-batch."""

from geocloak.operators.anonymity import assign_surrogates
from geocloak.streaming.cloaking import CloakReports
from tests import brute
from tests.compare import rows


def test_report_rows_are_checkpointed_once_per_batch(
    spark, small_limits, tmp_path, monkeypatch
):
    grid = {i: (i // 20 / 100, i % 20 / 100) for i in range(400)}
    pois = brute.to_dataframe(
        spark, grid | {1000 + i: grid[i] for i in range(0, 400, 50)}
    )
    reports = brute.to_dataframe(
        spark, {i: (x + 0.003, y + 0.001) for i, (x, y) in grid.items()}
    )
    expected = rows(
        assign_surrogates(reports, pois, 10, 5).select("id", "surrogate_id")
    )
    job = CloakReports(spark, f"{tmp_path}/job", pois, 10, 5)
    checkpointed_columns = []
    original_checkpoint = type(reports).checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(reports), "checkpoint", checkpoint_spy)
    batch = reports.selectExpr(
        "id AS report_id",
        "id AS user_id",
        "timestamp_seconds(0) AS reported_at",
        "x",
        "y",
    )
    job.apply(job.prepare(batch.union(batch)), step=1)
    assert sum("user_id" in columns for columns in checkpointed_columns) == 1
    assert rows(job.result().select("report_id", "surrogate_id")) == expected
    assert any(poi >= 1000 for _, poi in expected)
