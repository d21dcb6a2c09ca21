"""Every stream stopped and started again, with new files and re-delivered rows in between."""

from __future__ import annotations

import os

import pytest

from starhold.plans import encoding_jobs, metric_jobs, trial_jobs
from starhold.streaming import jobs as streams
from tests.compare import assert_same, duck_views

STREAMS = {
    "dedup": ("manifest", streams.manifest_dedup_stream, streams.STREAM_MANIFEST_DEDUP_SQL),
    "null_audit": ("manifest", streams.null_audit_stream, streams.STREAM_NULL_AUDIT_SQL),
    "daily_classes": ("manifest", streams.daily_class_stream, streams.STREAM_DAILY_CLASS_COUNTS_SQL),
    "run_accuracy": ("run_predictions", streams.run_accuracy_stream, metric_jobs.RUN_ACCURACY_SQL),
    "study_progress": ("search_trials", streams.study_progress_stream, trial_jobs.STUDY_PROGRESS_SQL),
    "score_arrivals": ("manifest_blind", streams.score_arrivals_stream, None),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restart_with_new_files(spark, data_root, tmp_path, name):
    table, run, sql = STREAMS[name]
    whole, base = f"{data_root}/sf0.001", tmp_path / "in"
    base.mkdir()
    for other in ("manifest", "manifest_blind", "run_predictions", "search_studies", "search_trials"):
        if other != table:
            os.symlink(f"{whole}/{other}.parquet", base / f"{other}.parquet")
    arriving = spark.read.parquet(f"{whole}/{table}.parquet")
    paths = streams.StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    key = arriving.columns[0]
    # The second file delivers some rows of the first one again.
    for part in (f"xxhash64(`{key}`) % 3 <= 0", f"xxhash64(`{key}`) % 3 >= 0"):
        arriving.where(part).coalesce(1).write.mode("append").parquet(str(base / f"{table}.parquet"))
        run(spark, str(base), paths)
    run(spark, str(base), paths)

    if name in ("dedup", "score_arrivals"):
        result = spark.read.parquet(paths.output)
    else:
        result = streams.latest_results(spark, paths.output)
    if sql:
        columns = {"dedup": ["PassengerId", "Transported", "recorded_at"]}.get(name, result.columns)
        assert_same(result.select(*columns), duck_views(whole), sql)
    else:
        batch = encoding_jobs.standin_scores(spark, whole).where("split = 'unlabelled'").select("PassengerId", "Transported")
        assert sorted(result.select("PassengerId", "Transported").collect()) == sorted(batch.collect())
