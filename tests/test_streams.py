"""Streaming jobs: files arriving in two rounds with a restart in between give the batch result, once."""

from __future__ import annotations

import os

import pytest

from rasterlake.jobs import common, streams
from rasterlake.plans import reads
from rasterlake.sources import codestreams as cs
from rasterlake.streaming import jobs as sj


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(a) == rows(b)


def _split_into(spark, df, folder):
    """Write ``df`` as two Parquet deliveries; return a function that releases the second one."""
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(folder, "part-a"))
    staged = os.path.join(folder + "-staged", "part-b")
    second.write.parquet(staged)

    def release():
        os.rename(staged, os.path.join(folder, "part-b"))

    return release


def _arrived(folder):
    return os.path.join(folder, "*")


def test_stream_catalog_equals_batch_scan(spark, small, scratch_dir):
    files = common.table(spark, small, "codestreams")
    src = os.path.join(scratch_dir, "incoming")
    release = _split_into(spark, files, src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    sj.stream_catalog(spark, _arrived(src), out, ckpt, fmt="parquet")
    release()
    sj.stream_catalog(spark, _arrived(src), out, ckpt, fmt="parquet")
    sj.stream_catalog(spark, _arrived(src), out, ckpt, fmt="parquet")  # nothing new: no repeats
    accepted, rejected = cs.scan_codestreams(files)
    _same(sj.streamed_catalog(spark, out), accepted.select(*cs.CATALOG_COLUMNS))
    assert sj.streamed_quarantine(spark, out).count() == rejected.count()


def test_stream_read_plans_equal_batch_plans(spark, small, scratch_dir):
    requests = common.table(spark, small, "requests")
    src = os.path.join(scratch_dir, "requests")
    release = _split_into(spark, requests, src)
    cat = common.catalogue(spark, small)
    out, ckpt = os.path.join(scratch_dir, "plans"), os.path.join(scratch_dir, "ckpt")
    sj.stream_read_plans(spark, _arrived(src), cat, out, ckpt)
    release()
    sj.stream_read_plans(spark, _arrived(src), cat, out, ckpt)
    batch = reads.plan_reads(requests, cat).select(*reads.PLAN_COLUMNS, "requested_at")
    streamed = spark.read.parquet(out)
    _same(streamed.select(*batch.columns), batch)
    assert streamed.select("request_id").distinct().count() == streamed.count()


def test_stream_error_stats_equal_batch(spark, small, scratch_dir):
    decoded = common.table(spark, small, "decoded")
    src = os.path.join(scratch_dir, "decoded")
    release = _split_into(spark, decoded, src)
    cat = common.catalogue(spark, small)
    clean = common.clean(spark, small, cat)
    out, ckpt = os.path.join(scratch_dir, "stats"), os.path.join(scratch_dir, "ckpt")
    sj.stream_error_stats(spark, _arrived(src), clean, cat, out, ckpt)
    release()
    sj.stream_error_stats(spark, _arrived(src), clean, cat, out, ckpt)
    batch = sj.error_stats_query(decoded, clean, cat).filter("n > 0")
    _same(sj.streamed_error_stats(spark, out).select(*batch.columns), batch)


STREAMED = {
    streams.stream_catalog: ["codestreams"],
    streams.stream_error_stats: ["decoded", "samples", "images"],
    streams.stream_read_plans: ["requests", "images"],
    streams.stream_encode_arrays: ["arrays"],
}


@pytest.mark.parametrize("job", STREAMED)
def test_streamed_tables_may_be_folders_of_files(spark, small, scratch_dir, job):
    for name in STREAMED[job]:
        common.table(spark, small, name).repartition(2).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    expected = job(spark, small)
    assert not expected.isEmpty()
    _same(job(spark, scratch_dir), expected)
