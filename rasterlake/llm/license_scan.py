"""Finding licence notices in texts by patience alignment.

Words that occur once in the text and once in the notice are anchors.  The longest
run of anchors that rises in both is kept, and the gaps between them are aligned in
the same way, where further words are unique.  The share of the notice's words that
find a partner is its coverage, so reworded and re-wrapped notices still count.

Alignment is tried only around words that every notice has some of, in windows a
little longer than the notice, so that a repeated notice is found each time.

A notice of a few words leaves nothing to align once one of them is another.  These
are found by their form: the name of a licence after "under", after "license:" or
before "licensed", whatever the verb, and SPDX lines with any identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.llm.license_notices import NAMES, NOTICES

COVERAGE = 0.85
WORD = re.compile(r"[^\W_]+")
SIGNAL = re.compile(r"licen[sc]|permission|redistribut|domain", re.I)
SIGNAL_WORD = re.compile(r"licen[sc]|permission|redistribut|domain")

_NAME = "|".join(f"(?P<n{i}>{pattern})" for i, (_, pattern) in enumerate(NAMES))
NAMED = re.compile(rf"(?:{_NAME})(?![^\W_])(?P<noun>[\W_]+licen[sc]es?\b)?", re.I)
NAMED_LICENSED = re.compile(rf"(?<![^\W_])(?:{_NAME})[\s-]+licen[sc]ed\Z", re.I)
# Names that are also other things; they count beside the word licence only.
SHARED_NAMES = {"MIT", "ISC", "Zlib", "LicenseRef-Apache", "LicenseRef-BSD"}
LEAD = re.compile(
    r"""\bunder[\W_]+(?:(?:either|both|any|one)[\W_]+(?:of[\W_]+)?)?(?:(?:the|an?)[\W_]+)?
    (?:(?:terms|conditions)[\W_]+(?:and[\W_]+conditions[\W_]+)?of[\W_]+(?:(?:the|an?)[\W_]+)?)?
    |(?P<field>\blicen[sc]e["']?[ \t]*[:=][ \t]*["'(\[]*(?:the[ \t]+)?)
    |(?P<licensed>\blicen[sc]ed\b)""", re.I | re.X
)
VERB = re.compile(r"\b(?:(?P<licensed>licen[sc]ed)|released|distributed|published|available|provided|offered)[\W_]+\Z", re.I)
ALSO = re.compile(r"(?:[\s,/]+(?:and|or|and/or)\b|[ \t]*[,/])\s*(?:(?:the|an?)\s+)?", re.I)
_ID = r"(?:\([ \t]*)*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?(?:[ \t]*\))*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
NEAR = 100  # characters before "under" or "licensed" that are looked at for a verb or a name

FOUND = "doc_id bigint, license string, start bigint, end bigint, coverage double"


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose second values rise, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            ends.append(i)
        else:
            tops[pile], ends[pile] = value, i
        before[i] = ends[pile - 1] if pile else -1
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Matching positions of ``a`` and ``b``, rising in both."""
    found: list[tuple[int, int]] = []
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = rising([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        found += anchors
        if anchors:
            borders = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            waiting += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(borders, borders[1:])]
    return sorted(found)


_TEMPLATES = [(name, WORD.findall(text.lower())) for name, text in NOTICES]


def named_licenses(text: str) -> list[tuple[str, int, int]]:
    """Short notices in ``text``, which give a licence by its name or identifier: (license, start, end).

    An SPDX line gives its whole expression, such as ``MIT OR Apache-2.0``.
    """
    found, lower = [], text.lower()
    if "under" not in lower and "licen" not in lower:
        return found
    for m in SPDX.finditer(text):
        expression = m[1]
        while expression.count(")") > expression.count("("):  # of a bracket around the line
            expression = expression[: expression.rindex(")")].rstrip()
        found.append((expression, m.start(), m.start(1) + len(expression)))
    for lead in LEAD.finditer(text):
        before = text[max(0, lead.start() - NEAR) : lead.start()]
        if lead["licensed"]:
            if m := NAMED_LICENSED.search(before + lead.group()):
                found.append((NAMES[int(m.lastgroup[1:])][0], lead.end() - len(m.group()), lead.end()))
            continue
        verb = None if lead["field"] else VERB.search(before)
        start, at = lead.start() - (len(verb.group()) if verb else 0), lead.end()
        sure = bool(lead["field"] or verb and verb["licensed"])
        names = []
        while m := NAMED.match(text, at):
            name = next(NAMES[int(k[1:])][0] for k, v in m.groupdict().items() if v is not None and k != "noun")
            names.append((name, start, m.end()))
            sure = sure or m["noun"] is not None
            also = ALSO.match(text, m.end())
            if not also:
                break
            start = at = also.end()
        found += [n for n in names if sure or n[0] not in SHARED_NAMES]
    return found


def find_notices(text: str, least: float = COVERAGE) -> list[tuple[str, int, int, float]]:
    """Notices in ``text``: (license, start, end, coverage), where the best of overlapping ones stays."""
    named = named_licenses(text)
    if not named and not SIGNAL.search(text):
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower().replace("licence", "license") for a, b in spans]
    signals = [i for i, w in enumerate(words) if SIGNAL_WORD.search(w)]
    found = set()
    for name, start, end in named:
        first = bisect_left(spans, (start, start))
        found.add((1.0, bisect_left(spans, (end, end)) - first, -first, name, start, end))
    for name, notice in _TEMPLATES:
        n, wanted = len(notice), Counter(notice)
        step = max(1, n // 4)
        begins = {
            max(0, at) for i in signals for at in range((i - n) // step * step, i + 1, step)
        }
        for begin in sorted(begins):
            window = words[begin : begin + n + 2 * step]
            if sum((wanted & Counter(window)).values()) < least * n:
                continue  # not even in any order
            pairs = align(window, notice)
            if len(pairs) >= least * n:
                first, last = begin + pairs[0][0], begin + pairs[-1][0]
                found.add((len(pairs) / n, len(pairs), -first, name, spans[first][0], spans[last][1]))
    kept: list[tuple[int, int, str, float]] = []  # in order and without overlaps
    for coverage, _, _, name, start, end in sorted(found, key=lambda f: (-f[1] * f[0] ** 4, f)):
        at = bisect_left(kept, (end,))
        if not at or kept[at - 1][1] <= start:
            kept.insert(at, (start, end, name, coverage))
    return [(name, start, end, coverage) for start, end, name, coverage in kept]


def _scan(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    for docs in batches:
        found = [
            (None if pd.isna(doc_id) else doc_id, *notice)
            for doc_id, text in zip(docs["doc_id"].astype(object), docs["text"]) if text
            for notice in find_notices(text, least)
        ]
        yield pd.DataFrame(found, columns=["doc_id", "license", "start", "end", "coverage"], dtype=object)


def scan(docs: DataFrame, least: float = COVERAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, ``license``, ``start``, ``end`` (code points) and ``coverage``.

    Null and empty texts have none, repeated rows are answered once each, null ids are
    kept, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(partial(_scan, least=least), FOUND)
