"""Decoding lifting kernels from codestream headers (ITU-T T.801, arbitrary transformation kernels)."""

from __future__ import annotations

import math
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = "struct<kind:string,exponent:int,residue:double,coefs:array<double>>"
KERNEL = f"struct<reversible:boolean,predict_only:boolean,steps:array<{STEP}>>"

NUMBER_FORMATS = ("b", "h", "f", "d")  # by the coefficient type of the segment


def decode_kernel(payload: bytes | None) -> dict | None:
    """Kernel of a segment's bytes after its length field; null if they end early.

    Two bytes of flags hold the number format, whether the kernel is reversible
    and whether its first step updates.  A predict-only kernel is reversible and
    has updates that change nothing, so its low band is an exact subsample.

    ``first`` is 1 if the first step of a rebuild changes odd positions.  ``mirrored`` lines go on
    beyond their ends in reverse; others repeat the last value of the same parity.  Steps
    that are not ``symmetric`` begin ``offset`` pairs further on.
    """
    if payload is None or len(payload) < 2:
        return None
    flags = int.from_bytes(payload[:2], "big")
    form = flags >> 8 & 7
    reversible, symmetric, first = bool(flags >> 12 & 1), bool(flags >> 11 & 1), flags >> 13 & 1
    if form >= len(NUMBER_FORMATS):
        return None
    at = 2

    def take(kind: str) -> float:
        nonlocal at
        value = struct.unpack_from(f">{kind}", payload, at)[0]
        at += struct.calcsize(kind)
        return value

    number, steps = NUMBER_FORMATS[form], []
    try:
        if not reversible:
            take(number)  # scaling factor
        for i in range(take("B")):
            offset = 0 if symmetric else take("b")
            exponent, residue = (take("B"), float(take(number))) if reversible else (None, None)
            coefs = [float(take(number)) for _ in range(take("B"))]
            kind = "update" if (i + first) % 2 == 0 else "predict"
            steps.append({"kind": kind, "exponent": exponent, "residue": residue, "coefs": coefs, "offset": offset})
    except struct.error:
        return None
    idle = all(
        not any(s["coefs"]) and math.floor(s["residue"] / 2 ** s["exponent"]) == 0
        for s in steps if reversible and s["kind"] == "update"
    )
    return {
        "reversible": reversible, "predict_only": reversible and idle, "steps": steps,
        "symmetric": symmetric, "mirrored": bool(flags >> 14 & 1), "first": first,
    }


def lifting_kernel(payload: Column) -> Column:
    """Decoded kernel of a segment's bytes, which are few; floating-point fields need more than SQL functions."""

    def decoded(payloads: pd.Series) -> pd.DataFrame:
        rows = [decode_kernel(p) or {} for p in payloads]
        for row in rows:
            for step in row.get("steps", ()):
                del step["offset"]
        fields = ("reversible", "predict_only", "steps")
        return pd.DataFrame({k: [r.get(k) for r in rows] for k in fields}, dtype=object)

    return F.pandas_udf(decoded, KERNEL)(payload)
