"""Streaming jobs run to completion over an archive's tables, returning their final output.

Each run uses a fresh output and checkpoint folder under the session's
checkpoint folder, processes everything available and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rasterlake.jobs import common
from rasterlake.session import checkpoint_dir, store
from rasterlake.sources.tables import arriving_table
from rasterlake.streaming import jobs as sj


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{name}-{os.urandom(6).hex()}")


def stream_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Header catalogue built incrementally from the codestreams table read as a stream."""
    base = _scratch(spark, "stream-catalog")
    source = arriving_table(root, "codestreams")
    sj.stream_catalog(spark, source, f"{base}/out", f"{base}/checkpoint", fmt="parquet")
    return sj.streamed_catalog(spark, f"{base}/out")


def stream_error_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running per-image error statistics of decoded rows read as a stream."""
    base = _scratch(spark, "stream-errors")
    cat = store(common.catalogue(spark, root))
    clean = store(common.clean(spark, root, cat))
    sj.stream_error_stats(spark, arriving_table(root, "decoded"), clean, cat, f"{base}/out", f"{base}/checkpoint")
    return sj.streamed_error_stats(spark, f"{base}/out")


def stream_read_plans(spark: SparkSession, root: str) -> DataFrame:
    """Read plans of requests read as a stream, one row per request id."""
    base = _scratch(spark, "stream-plans")
    cat = store(common.catalogue(spark, root))
    sj.stream_read_plans(spark, arriving_table(root, "requests"), cat, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_encode_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Pyramids of array uploads read as a stream, each upload once."""
    base = _scratch(spark, "stream-arrays")
    sj.stream_encode_arrays(spark, arriving_table(root, "arrays"), f"{base}/out", f"{base}/checkpoint")
    return sj.streamed_coeffs(spark, f"{base}/out")
