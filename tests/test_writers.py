"""Jobs that write tables: ingest reruns and the catalogue upsert under replays and reordering."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rasterlake.jobs import common
from rasterlake.sources import catalog, ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_catalogue_upsert_ignores_replays_and_order(spark, odd, scratch_dir):
    images = common.table(spark, odd, "images")
    micros = F.unix_micros("scanned_at")
    cut = images.agg(F.percentile_approx(micros, 0.5)).first()[0]
    early, late = images.filter(micros <= cut), images.filter(micros > cut)
    root = os.path.join(scratch_dir, "catalog")
    catalog.upsert_current_catalog(spark, late, root)
    catalog.upsert_current_catalog(spark, early, root)
    current = catalog.upsert_current_catalog(spark, images, root)  # everything again: a replay
    want = catalog.current_catalog_report(images)
    assert _rows(current.select(*want.columns)) == _rows(want)
    history = spark.read.parquet(os.path.join(root, "history"))
    assert history.count() == images.dropDuplicates(["image_id", "scanned_at"]).count()
