"""Finding credentials in texts by their form and by their randomness.

Three forms count wherever they occur: a value assigned to a name such as
``password``, access keys that begin with AKIA, and long lower-case hexadecimal
runs.  Beyond these, a window slides over every long run of key characters and
its Shannon entropy is kept up to date by the counts of the one character that
enters and the one that leaves.  Windows above the threshold of their character
class are joined into a span, unless an allow-list rule explains them.  A sample mark
explains only the value that holds it, not others in the same run.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.I
)
ASSIGN_HINT = re.compile(r"[Pp][Aa][Ss][Ss]|[Ss][Ee][Cc][Rr]|[Tt][Oo][Kk][Ee]|[Aa][Pp][Ii]")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")

VALUE_CHARS, ACCESS_CHARS, HEX_CHARS, RUN_CHARS = 8, 16, 32, 20

# Character class of a run: what it may hold, window length and least entropy in bits.
# Twenty random characters of these alphabets have about 3.3 and 4.1 bits.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9a-fA-F]+\Z"), 20, 3.0),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+\Z"), 20, 3.8),
)

# Runs that are random-looking but public, or not random: words, paths, UUIDs.
ALLOWED = (
    re.compile(r"[a-z]+\Z|[A-Z]?[a-z]+\Z|[A-Z]+\Z|[0-9]+\Z"),
    re.compile(r"(?:[A-Za-z]+[-_/=+])*[A-Za-z]+[-_/=+]*\Z"),
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z"),
)

# Marks of sample keys: words, and filling that may also stand inside a real key.
SAMPLE = re.compile(r"example|sample|placeholder|changeme", re.I)
FILLING = re.compile(r"x{6}|0{8}|1234567", re.I)
_ROWS = ("0123456789", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_STEPS = "|".join(sorted({f"{a}(?={b})" for row in _ROWS for a, b in zip(row, row[1:])}))
FILLED = re.compile(rf"x{{6,}}|0{{8,}}|(?:{_STEPS}){{4,}}.", re.I)
# An equals sign before a value, or a whole word between separators.
BETWEEN = re.compile(r"=++(?!\Z)|(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z0-9])")
PART = re.compile(r"[A-Za-z0-9]+")


def entropy_spans(run: str, window: int, least: float) -> list[tuple[int, int]]:
    """Joined windows of ``run`` whose Shannon entropy is at least ``least`` bits."""
    size = min(window, len(run))
    weight = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    most = size * (math.log2(size) - least) + 1e-9  # of the sum of count * log2(count)
    counts = dict.fromkeys(run, 0)
    total, spans = 0.0, []
    for i, c in enumerate(run):
        if i >= size:
            leaves = run[i - size]
            counts[leaves] -= 1
            total += weight[counts[leaves]] - weight[counts[leaves] + 1]
        counts[c] += 1
        total += weight[counts[c]] - weight[counts[c] - 1]
        if i >= size - 1 and total <= most:
            start = i - size + 1
            if spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _random_spans(run: str) -> list[tuple[int, int]]:
    """Entropy spans of a run by the window and threshold of its character class."""
    if len(run) < RUN_CHARS or any(rule.match(run) for rule in ALLOWED):
        return []
    _, _, window, least = next(c for c in CLASSES if c[1].match(run))
    return entropy_spans(run, window, least)


def _values(run: str) -> Iterator[tuple[int, str]]:
    """Parts of a run, with their places, that no sample word explains.

    As a word of its own, as in ``SAMPLE_KEY=...`` or ``sample/...``, it is a label and
    parts what stands around it.  Inside a value it explains this value, except for parts
    between separators that are long enough to be keys themselves.
    """
    borders = [m.span() for m in BETWEEN.finditer(run) if m.group()[0] == "=" or SAMPLE.search(m.group())]
    for (_, start), (end, _) in zip([(0, 0), *borders], [*borders, (len(run), 0)]):
        value = run[start:end]
        if SAMPLE.search(value):
            yield from ((start + m.start(), m.group()) for m in PART.finditer(value) if not SAMPLE.search(m.group()))
        else:
            yield start, value


def random_spans(run: str) -> list[tuple[int, int]]:
    """Entropy spans of ``run`` without sample keys."""
    if not SAMPLE.search(run) and not FILLING.search(run):
        return _random_spans(run)
    if any(rule.match(run) for rule in ALLOWED):
        return []
    spans = []
    for at, value in _values(run):
        places = range(len(value))
        if FILLING.search(value):  # what stands around the filling must be random by itself
            filled = {i for m in FILLED.finditer(value) for i in range(*m.span())}
            places = [i for i in places if i not in filled]
        found = _random_spans("".join(value[i] for i in places))
        spans += [(at + places[a], at + places[b - 1] + 1) for a, b in found]
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of ``text`` in code points, by start and then in the order of ``KINDS``."""
    found: list[tuple[int, int, int]] = []
    if ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= VALUE_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_CHARS]
    runs = [(m.start(), m.group()) for m in RUN.finditer(text)]
    for at, run in runs:  # every long hexadecimal run lies inside one of these
        found += [
            (at + m.start(), 2, at + m.end()) for m in HEX.finditer(run) if m.end() - m.start() >= HEX_CHARS
        ]
    found.sort()
    starts, reach = [a for a, _, _ in found], list(accumulate((b for _, _, b in found), max))
    for at, run in runs:
        for a, b in random_spans(run):
            before = bisect_left(starts, at + b)  # spans that begin before this one ends
            if not before or reach[before - 1] <= at + a:
                found.append((at + a, 3, at + b))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] if t else [] for t in docs["text"]
        ]
        yield pd.DataFrame({"doc_id": docs["doc_id"], "spans": spans})


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end) in code points.

    Texts are read whole, wherever their rows lie, without a shuffle.  Null and
    empty texts have no spans, repeated rows are answered once each, null ids are
    kept, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(_scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _redacted(text: str | None) -> str | None:
    if not text:
        return text
    parts, at = [], 0
    for _, start, end in sorted(find_secrets(text), key=lambda s: s[1:]):
        if end <= at:
            continue
        parts += [text[at:start], "[REDACTED]" if start >= at else ""]
        at = end
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every found span of ``text_col`` replaced by ``[REDACTED]``.

    Overlapping spans become one replacement.  Null texts stay null and all other
    columns are passed on unchanged.
    """
    mask = F.pandas_udf(lambda texts: texts.map(_redacted, na_action="ignore"), "string")
    return docs.withColumn(text_col, mask(F.col(text_col)))
