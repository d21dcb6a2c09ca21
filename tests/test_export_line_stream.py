"""The stream of raw export lines: late headers, restarts, files without a header."""

from __future__ import annotations
from starhold.streaming.export_lines import export_lines_stream, judged_lines, landed_lines, stream_export_lines
from starhold.streaming.jobs import StreamPaths


def _land(spark, base, rows):
    """One more file for the stream."""
    spark.createDataFrame(rows, "export_id bigint, line_no bigint, line string").coalesce(1).write.mode("append").parquet(f"{base}/manifest_exports.parquet")


def test_late_headers_and_restarts_lose_and_repeat_nothing(spark, tmp_path):
    # Made-up export lines for the test. File 1 gets its header in the third run, file 3 never.
    arrivals = [
        [(1, 3, "a,12\r"), (1, 4, "a,12\r"), (1, 5, ""), (2, 1, "Age,PassengerId,Transported"), (2, 2, "5,x,True"), (3, 2, "q,1")],
        [(1, 6, "b,old"), (1, 7, 'c,"NA"'), (2, 3, "5,x"), (3, 3, "\r"), (1, 8, "b,NA")],
        [(1, 1, "\ufeffPassengerId,Age\r"), (1, 2, "d,1.5"), (2, 4, "NA,,False")],
        [(1, 9, "e,2"), (3, 4, "r,2"), (1, 10, "e,2,3")],
    ]
    base, paths = str(tmp_path / "in"), StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    for rows in arrivals:
        _land(spark, base, rows)
        export_lines_stream(spark, base, paths)
    # As after a failure: the last micro-batch isn't known as committed, so it is run again.
    last = max((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    export_lines_stream(spark, base, paths)
    assert spark.read.parquet(f"{paths.output}/done").count() == len(arrivals) + 1

    got = judged_lines(spark, paths).collect()
    reasons = {(r["export_id"], r["line_no"]): r["reason"] for r in got}
    assert len(got) == len(reasons) == 13
    assert {k: v for k, v in reasons.items() if v} == {
        (1, 6): "type", (1, 7): "type", (1, 10): "field_count", (2, 3): "field_count", (3, 2): "no_header", (3, 4): "no_header",
    }
    rows = {(r["export_id"], r["line_no"]): (r["labelled"], r["PassengerId"], r["Age"], r["Transported"]) for r in got if not r["reason"]}
    assert rows[(1, 3)] == rows[(1, 4)] == (False, "a", 12.0, None)
    assert rows[(2, 2)] == (True, "x", 5.0, True) and rows[(2, 4)] == (True, None, None, False)
    stored = {r["line_no"]: r["line"] for r in landed_lines(spark, paths).where("state = 'malformed' and export_id = 1").collect()}
    assert stored == {6: "b,old", 7: 'c,"NA"', 10: "e,2,3"}
