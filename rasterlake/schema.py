"""Declared schemas of the archive tables.

Reading with a declared schema (instead of inferring it) pins column types,
lets Spark skip schema discovery over many files, and fails fast when a
delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

_XY = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
_WH = T.StructType([T.StructField("w", T.IntegerType()), T.StructField("h", T.IntegerType())])

SAMPLES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("v", T.LongType()),
    ]
)

COD = T.StructType(
    [
        T.StructField("levels", T.IntegerType()),
        T.StructField("progression", T.StringType()),
        T.StructField("layers", T.IntegerType()),
        T.StructField("color_transform", T.BooleanType()),
        T.StructField("reversible", T.BooleanType()),
        T.StructField("kernel", T.StringType()),
        T.StructField("block_w", T.IntegerType()),
        T.StructField("block_h", T.IntegerType()),
        T.StructField("precincts", T.ArrayType(_WH)),
        T.StructField(
            "steps",
            T.ArrayType(
                T.StructType(
                    [T.StructField("kind", T.StringType()), T.StructField("coef", T.DoubleType())]
                )
            ),
        ),
    ]
)

IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("num_components", T.IntegerType()),
        T.StructField("bit_depth", T.IntegerType()),
        T.StructField("is_signed", T.BooleanType()),
        T.StructField("channel_order", T.StringType()),
        T.StructField("image_offset", _XY),
        T.StructField("tile_size", _WH),
        T.StructField("tile_offset", _XY),
        T.StructField(
            "downsampling",
            T.ArrayType(
                T.StructType(
                    [T.StructField("dx", T.IntegerType()), T.StructField("dy", T.IntegerType())]
                )
            ),
        ),
        T.StructField("cod", COD),
        T.StructField("qstep", T.DoubleType()),
        T.StructField("header_size", T.LongType()),
        T.StructField("nbytes", T.LongType()),
        T.StructField("tile_parts", T.ArrayType(T.LongType())),
        T.StructField("scanned_at", T.TimestampType()),
    ]
)

COEFFS = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("detail_level", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("v_idx", T.IntegerType()),
        T.StructField("u_idx", T.IntegerType()),
        T.StructField("q", T.LongType()),
    ]
)

DECODED = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("v", T.LongType()),
        T.StructField("decoded_at", T.TimestampType()),
    ]
)

ARRAYS = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("channel_order", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("values", T.ArrayType(T.LongType())),
        T.StructField("content", T.BinaryType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("image_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("skip_data", T.IntegerType()),
        T.StructField("skip_recon", T.IntegerType()),
        T.StructField("kernel", T.StringType()),
        T.StructField("reversible", T.BooleanType()),
        T.StructField("progression", T.StringType()),
        T.StructField("channel_order", T.StringType()),
        T.StructField("ndim", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("qstep", T.DoubleType()),
        T.StructField("num_decompositions", T.IntegerType()),
        T.StructField("tileparts_at_resolutions", T.BooleanType()),
        T.StructField("tileparts_at_components", T.BooleanType()),
        T.StructField("tlm", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

UNITS = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("resolution", T.IntegerType()),
        T.StructField("c", T.IntegerType()),
        T.StructField("py", T.IntegerType()),
        T.StructField("px", T.IntegerType()),
        T.StructField("nbytes", T.LongType()),
    ]
)

CODESTREAMS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CONTAINER_PAGES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("compression", T.IntegerType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("nbytes", T.LongType()),
    ]
)

TABLES = {
    "samples": SAMPLES,
    "images": IMAGES,
    "coeffs": COEFFS,
    "decoded": DECODED,
    "arrays": ARRAYS,
    "requests": REQUESTS,
    "units": UNITS,
    "codestreams": CODESTREAMS,
    "container_pages": CONTAINER_PAGES,
}
