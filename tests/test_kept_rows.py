"""What streaming jobs keep in memory of a batch."""

import pytest


@pytest.fixture
def kept(spark, monkeypatch):
    """The columns of every table that is cached."""
    frame, found = type(spark.range(0)), []
    cache = frame.cache
    monkeypatch.setattr(frame, "cache", lambda df: found.append(df.columns) or cache(df))
    return found


def no_lines(spark):
    return spark.createDataFrame([], "seq long, received_at timestamp, value string")


def test_routing_keeps_no_lines(spark, tmp_path, kept):
    from assetlens.streaming.asset_jobs import MessageRouteJob

    MessageRouteJob(spark, f"{tmp_path}/out").process(no_lines(spark), 0)
    assert kept == [["seq", "route", "task_id"]]


def test_change_sync_keeps_no_lines(spark, tmp_path, kept):
    from assetlens import schemas
    from assetlens.streaming.asset_jobs import ChangeSyncJob

    ChangeSyncJob(spark, f"{tmp_path}/out", "test", "user", schemas.USER_ROW, "name", ["id", "name"]).process(no_lines(spark), 0)
    assert len(kept) == 1 and not {"value", "env"} & set(kept[0])
