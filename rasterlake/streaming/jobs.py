"""Streaming jobs over arriving files and rows.

All run with ``trigger(availableNow=True)``: process everything that has
arrived, then stop.  Progress lives in the checkpoint folder, so a stopped job
restarts where it left off.

* :func:`stream_catalog` appends one scan row per arriving file to a Parquet
  file sink; the sink's commit log makes every file appear exactly once even
  when a batch is replayed after a failure.
* :func:`stream_error_stats` keeps running per-image statistics in streaming
  state and publishes the complete result table as a new committed version
  after every batch, so a replayed batch rewrites the same result.
* :func:`stream_read_plans` drops re-delivered request ids across batches
  (without a watermark, so no late request is lost) and appends plan rows to
  a Parquet file sink.
* :func:`stream_encode_arrays` publishes the pyramids of each batch of uploads
  under its batch id, which a replayed batch takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterlake import schema
from rasterlake.functions.dtype import dtype_hi, dtype_lo
from rasterlake.functions.shapes import shl
from rasterlake.operators import lifting, pyramid
from rasterlake.plans import reads
from rasterlake.session import store
from rasterlake.sources import arrays, versioned
from rasterlake.sources import codestreams as cs


def table_stream(spark: SparkSession, folder: str, table_schema, glob: str | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``folder`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(table_schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def codestream_stream(spark: SparkSession, source: str, fmt: str = "binaryFile", glob: str | None = None) -> DataFrame:
    """Arriving codestream files as a stream of ``path, modification_time, length, content`` rows.

    ``fmt='binaryFile'`` watches a folder of files; ``fmt='parquet'`` watches
    a folder of codestreams-table files.  The schema is fixed up front.
    """
    if fmt == "binaryFile":
        reader = spark.readStream.format("binaryFile")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        files = reader.load(source)
        return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    return table_stream(spark, source, schema.CODESTREAMS, glob)


def stream_catalog(
    spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "binaryFile", glob: str | None = None
) -> None:
    """Catalogue every arriving file once; rows land under ``out`` partitioned by outcome."""
    scanned = cs.scan(codestream_stream(spark, source, fmt, glob)).select(
        *cs.CATALOG_COLUMNS, "length", "reason",
        F.when(F.col("reason").isNull(), F.lit("catalogued")).otherwise(F.lit("quarantined")).alias("outcome"),
    )
    q = (
        scanned.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streamed_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Committed catalogue rows of :func:`stream_catalog` (read through the sink's commit log)."""
    return spark.read.parquet(out).filter(F.col("outcome") == "catalogued").select(*cs.CATALOG_COLUMNS)


def streamed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Committed quarantine rows of :func:`stream_catalog`."""
    return spark.read.parquet(out).filter(F.col("outcome") == "quarantined").select("path", "length", "reason")


def error_stats_query(decoded: DataFrame, clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per-image running statistics of decoded rows matched with their source (batch or stream)."""
    src = clean.select("image_id", "c", F.col("y").alias("sy"), F.col("x").alias("sx"), F.col("v").alias("sv"))
    d = decoded.select(
        "image_id", "c", "v", "decoded_at",
        shl(F.col("y"), F.col("level")).alias("sy"), shl(F.col("x"), F.col("level")).alias("sx"),
    )
    m = d.join(src, ["image_id", "c", "sy", "sx"], "left").join(
        catalogue.select("image_id", "bit_depth", "is_signed"), "image_id", "left"
    )
    matched = F.col("sv").isNotNull()
    err = F.col("v") - F.col("sv")
    lo, hi = dtype_lo(F.col("bit_depth"), F.col("is_signed")), dtype_hi(F.col("bit_depth"), F.col("is_signed"))
    return m.groupBy("image_id").agg(
        F.count_if(matched).alias("n"),
        F.count_if(~matched).alias("unmatched"),
        F.sum(F.when(matched, err.cast("decimal(38,0)") * err.cast("decimal(38,0)"))).cast("decimal(38,0)")
        .alias("sum_sq_error"),
        F.max(F.when(matched, F.abs(err))).alias("max_abs_error"),
        F.count_if(matched & (F.col("v") < lo)).alias("below_range"),
        F.count_if(matched & (F.col("v") > hi)).alias("above_range"),
        F.max(F.when(matched, F.col("decoded_at"))).alias("last_decoded_at"),
    )


def stream_error_stats(
    spark: SparkSession, decoded_source: str, clean: DataFrame, catalogue: DataFrame, out: str, checkpoint: str,
    glob: str | None = None,
) -> None:
    """Run :func:`error_stats_query` over decoded rows arriving under ``decoded_source``.

    After each batch the complete per-image table is written as a new
    committed version of ``out`` (a replayed batch writes the same table again).
    ``clean`` and ``catalogue`` are the static sides of the join; pass them
    written (checkpointed) so that micro-batches do not recompute them.
    """
    stream = table_stream(spark, decoded_source, schema.DECODED, glob)
    # Decoded rows arrive once per file (the source's commit log sees to it),
    # so the only state kept is one aggregate row per image.
    stats = error_stats_query(stream, clean, catalogue)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = versioned.new_version()
        versioned.write_version(batch, out, version)
        versioned.commit(batch.sparkSession, out, version, batch_id=batch_id)

    q = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streamed_error_stats(spark: SparkSession, out: str) -> DataFrame:
    """The latest published per-image statistics (images with at least one matched row)."""
    return versioned.read_latest(spark, out).filter(F.col("n") > 0)


def stream_read_plans(
    spark: SparkSession, requests_source: str, catalogue: DataFrame, out: str, checkpoint: str,
    glob: str | None = None,
) -> None:
    """Plan byte ranges for read requests as they arrive; a re-delivered request id yields one row."""
    stream = table_stream(spark, requests_source, schema.REQUESTS, glob)
    plans = reads.plan_reads(stream, catalogue).select(*reads.PLAN_COLUMNS, "requested_at")
    q = (
        plans.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


ENCODE_KERNEL, ENCODE_LEVELS = "rev53", 5


def stream_encode_arrays(
    spark: SparkSession, arrays_source: str, out: str, checkpoint: str, glob: str | None = None
) -> None:
    """Store arriving array uploads as pyramids with the default write settings, each upload once.

    Every batch publishes its coefficients, image ids and quarantine together.  Ids that an
    earlier batch has published are left out, and a replayed batch replaces its own first
    attempt, so neither restarts nor repeated deliveries change the result.
    """

    def encode(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        uploads = arrays.classify_uploads(batch)
        earlier = versioned.read_batches(session, out, "images", before=batch_id)
        if earlier is not None:
            uploads = uploads.join(earlier.select("image_id"), "image_id", "left_anti")
        uploads = store(uploads, "uploads")
        samples = arrays.samples_from_uploads(uploads.filter(F.col("reason").isNull())).withColumns(
            {"kcode": F.lit(lifting.KERNEL_CODES[ENCODE_KERNEL]), "levels": F.lit(ENCODE_LEVELS)}
        )
        coeffs = pyramid.decompose(store(samples, "raster"), ENCODE_LEVELS, [ENCODE_KERNEL]).drop("kcode")
        bad = uploads.filter(F.col("reason").isNotNull()).select("image_id", "shape", "order", "dtype", "reason")
        versioned.publish(
            session, out, {"coeffs": coeffs, "images": uploads.select("image_id", "shape"), "quarantine": bad},
            {"coeffs": ["detail_level"]}, batch_id=batch_id,
        )

    q = (
        table_stream(spark, arrays_source, schema.ARRAYS, glob).writeStream
        .foreachBatch(encode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streamed_coeffs(spark: SparkSession, out: str) -> DataFrame:
    """Coefficients of all uploads that :func:`stream_encode_arrays` has published."""
    rows = versioned.read_batches(spark, out, "coeffs")
    return rows.select(*pyramid.BAND_KEYS, F.col("q").cast("bigint").alias("q"))
