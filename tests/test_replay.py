"""Stored tables landed as a file stream: the batches keep the order, and each is shared out over files."""

from __future__ import annotations

from assetlens.sources import replay
from assetlens.streaming.runner import run_to_end


def test_large_batches_have_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "FILE_ROWS", 10)
    folder, batches = str(tmp_path / "landed"), {}
    assert replay.land_in_order(spark.range(200), folder, "id", 4) == 20
    files = replay.files_per_batch(spark, folder)
    assert files == 5
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", files).parquet(folder)
    run_to_end(stream, lambda df, n: batches.update({n: sorted(r.id for r in df.collect())}), str(tmp_path / "checkpoint"))
    assert len(batches) == 4 and min(map(len, batches.values())) > 10
    assert [i for n in sorted(batches) for i in batches[n]] == list(range(200))
