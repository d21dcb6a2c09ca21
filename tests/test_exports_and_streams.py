"""Raw CSV export parsing, submission checks and streaming restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starhold.plans import encoding_jobs
from starhold.streaming import jobs as streams

HEADER = "PassengerId,HomePlanet,CryoSleep,Cabin,Destination,Age,VIP,RoomService,FoodCourt,ShoppingMall,Spa,VRDeck,Name,Transported"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "export_id bigint, line_no bigint, line string")


def test_stream_restart_writes_each_passenger_once(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    paths = streams.StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    streams.manifest_dedup_stream(spark, base, paths)
    streams.manifest_dedup_stream(spark, base, paths)
    out = spark.read.parquet(paths.output)
    distinct = spark.read.parquet(f"{base}/manifest.parquet").select("PassengerId").distinct().count()
    assert out.count() == distinct == out.select("PassengerId").distinct().count()


def test_stream_scores_equal_batch_scores(spark, data_root):
    base = f"{data_root}/sf0.001"
    streamed = {r["PassengerId"]: r["decision"] for r in streams.stream_score_arrivals(spark, base).collect()}
    batch = encoding_jobs.standin_scores(spark, base).where(F.col("split") == "unlabelled").collect()
    assert len(streamed) == len(batch)
    for r in batch:
        assert streamed[r["PassengerId"]] == pytest.approx(r["decision"], abs=1e-12)
