"""Session helpers: building a session, the checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast.  Catalogue-like tables carry a
# few hundred bytes per row, so this keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 200_000

# The same for rows that hold a few numbers, such as the settings of an image.
NARROW_MAX_ROWS = 2_000_000

# Rows that a task gets of tables with one row per sample.  Up to SORTLESS_PARTS parts
# a shuffle writes them without holding its rows, so more parts are made only for rows
# that would exceed FULL_TASK in each.
ROWS_PER_TASK, FULL_TASK, SORTLESS_PARTS = 500_000, 3_000_000, 200


def build_session(master: str | None = None, app_name: str = "rasterlake", **conf: str) -> SparkSession:
    """Session with the settings the jobs are written for (UTC, AQE, skew joins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; that setting is used as is.
    Only a local session without one gets a fresh folder of its own, since a
    machine-local folder is no use to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rasterlake-ckpt-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path in the checkpoint folder that nothing has used yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and return a DataFrame reading it.

    It cuts the lineage: a lost executor reads the written rows again.  Unlike a
    checkpoint of rows, the table keeps column pruning and filter pushdown.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when it provably holds at most ``max_rows`` rows.

    The bound is checked with a ``limit(max_rows + 1).count()`` job; larger
    sides are returned unchanged so the planner picks a shuffle join (and AQE
    may still switch to a broadcast once it sees runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def per_image(df: DataFrame) -> DataFrame:
    """``df``, which has a few numbers for each image, hinted to be broadcast up to :data:`NARROW_MAX_ROWS` rows.

    A join by image without it would bring all samples of an image into one task.
    """
    return broadcast_if_small(df, NARROW_MAX_ROWS)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` in parts that a task can hold.

    Left to itself, Spark joins parts up to a size in compressed bytes.  Samples compress
    so well that a task would then hold many millions of them.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parts = max(min(math.ceil(rows / ROWS_PER_TASK), SORTLESS_PARTS), math.ceil(rows / FULL_TASK))
    if parts > SORTLESS_PARTS:
        # A task that deals out to so many holds all its rows, which may be a whole file's, so they
        # are dealt out twice.  The condition always holds; it keeps Spark from merging both steps.
        df = df.repartition(SORTLESS_PARTS, *keys).filter(F.monotonically_increasing_id() >= 0)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)


def block_bits() -> int:
    """Side of a square block of samples as a power of 2, so that a task gets about 30 of them and tasks come out alike."""
    return ((ROWS_PER_TASK // 30).bit_length() - 1) // 2


def join_samples(left: DataFrame, right: DataFrame, rows: int, keys: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by position, where the larger of them has about ``rows`` rows.

    Both are dealt out in parts that a task can hold.  Stored samples take so few bytes
    that Spark would otherwise broadcast many millions of them to every task.
    """
    if rows <= ROWS_PER_TASK:
        return left.join(right, keys, how)
    return spread(left, rows, *keys).join(spread(right, rows, *keys).hint("merge"), keys, how)
