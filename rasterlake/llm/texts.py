"""Helpers shared by the corpus operators: hold-out splits and Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterlake.session import broadcast_if_small


def holdout_bucket(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``folds`` (null ids: fold 0)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0).cast("bigint"))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of an Arrow string column, and the offsets of each text in them.

    Null texts are empty.  No text is copied into a Python string.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, n_docs: int) -> DataFrame:
    """Texts and labels of about ``n_docs`` rows of ``labels`` (doc_id, label), picked by a hash of the id.

    The labels are drawn before they meet the documents, so this side is always
    small.  Rows without id or label are left out; columns are ``text`` and ``label``.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    share = n_docs / max(1, known.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = broadcast_if_small(known.filter(draw < share))
    return docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "label")
