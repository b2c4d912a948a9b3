"""Finding benchmark passages in documents, also when they were edited.

A passage of ``m`` characters keeps at least ``m - q + 1 - q * k`` of its character
q-grams through ``k`` edits, and these stay close to one diagonal of the matrix of
document against passage.  So shared q-grams are counted in overlapping bands of
diagonals.  What reaches this bound may still share no more than a common beginning, so
shorter q-grams are counted there too, and only bands that pass are aligned.  Passages
too short for such counts are sought word for word.

Texts are compared in lower case with every white space run as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.session import store

Q = 8
SHORT_Q = 4  # of the second count, within a band
EDIT_SHARE = 0.1  # edits allowed for each character of a passage
LEAST_CHARS = 32  # shorter passages are sought without edits
LEAST_WORDS = 4  # of those; fewer words occur in any text
PIECE_CHARS = 400  # longer passages are sought in half-overlapping pieces of this length
BLOCK_CHARS = 4_000_000  # of passages searched for in one pass over the documents
TABLE_BITS = 22
CELLS_AT_ONCE = 1 << 22  # characters compared together

LEAKS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def normal(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """32-bit hash of each sequence of ``Q`` characters, from hashes of halves."""
    hashed, width = chars * _FACTORS[0], 1
    while width < Q:
        if len(hashed) <= width:
            return hashed[:0]
        hashed = (hashed[:-width] * _FACTORS[width.bit_length()]) ^ hashed[width:]
        hashed ^= hashed >> np.uint32(15)
        width *= 2
    return hashed


def edit_budget(length: int) -> int:
    """Allowed edits, fewer for passages so short that no q-gram would have to survive them."""
    return min(int(EDIT_SHARE * length), (length - Q) // Q)


def banded_distance(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Least edits between ``passage`` and any part of ``text`` on diagonals ``low`` to ``high``.

    Returns the edits, and where that part begins and ends in ``text``.
    """
    width, far = high - low + 1, len(passage) + len(text)
    step = np.arange(width)
    padded = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low : max(first, last) - low] = text[first : max(first, last)]
    inside = (step + low >= 0) & (step + low <= len(text))
    cost = np.where(inside, 0, far)
    start = step + low
    for i, c in enumerate(passage):
        diagonal = cost + (padded[i : i + width] != c)
        skipped = np.append(cost[1:] + 1, far)  # this character is missing in the text
        from_skipped = skipped < diagonal
        best = np.where(from_skipped, skipped, diagonal)
        start = np.where(from_skipped, np.append(start[1:], 0), start)
        run = np.minimum.accumulate(best - step)  # characters that only the text has
        source = np.maximum.accumulate(np.where(best - step == run, step, 0))
        cost, start = run + step, start[source]
    at = int(cost.argmin())
    return int(cost[at]), int(start[at]), at + low + len(passage)


def _overlaps(spans: list[tuple[int, int]], start: int, end: int, slack: int) -> bool:
    """Whether one of ``spans`` overlaps; their ends rise, but for ``slack``."""
    for first, last in reversed(spans):
        if last + slack <= start:
            return False
        if first < end and start < last:
            return True
    return False


@dataclass
class PassageIndex:
    """Pieces of passages, and where each q-gram hash occurs in them."""

    item_ids: list[int | None]  # of the pieces, then of the phrases
    pieces: list[np.ndarray]
    grams: np.ndarray  # sorted hashes
    piece: np.ndarray
    place: np.ndarray
    present: np.ndarray  # whether any gram has these leading bits
    phrases: list[str]  # passages too short for edits

    @classmethod
    def build(cls, items: list[tuple[int | None, str | None]], least_words: int = LEAST_WORDS) -> PassageIndex:
        item_ids, pieces = [], []
        short = [(item_id, normal(text)) for item_id, text in items]
        short = [(i, t) for i, t in short if len(t) < LEAST_CHARS and len(t.split()) >= max(1, least_words)]
        for item_id, text in items:
            chars = codes(normal(text))
            if len(chars) >= LEAST_CHARS:
                for at in range(0, max(1, len(chars) - PIECE_CHARS // 2), PIECE_CHARS // 2):
                    item_ids.append(item_id)
                    pieces.append(chars[at : at + PIECE_CHARS])
        hashes = [gram_hashes(p) for p in pieces] or [np.zeros(0, np.uint32)]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << TABLE_BITS, bool)
        present[grams >> np.uint32(32 - TABLE_BITS)] = True
        return cls(
            item_ids + [i for i, _ in short], pieces, grams[order],
            np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order],
            np.concatenate([np.arange(len(h)) for h in hashes])[order], present,
            [t for _, t in short],
        )

    def __post_init__(self) -> None:
        self.budget = np.array([edit_budget(len(p)) for p in self.pieces] or [0])
        self.bound = np.array([len(p) - Q + 1 - Q * edit_budget(len(p)) for p in self.pieces] or [1])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        numbers: dict[str, list[int]] = {}
        for i, phrase in enumerate(self.phrases):
            numbers.setdefault(phrase, []).append(len(self.pieces) + i)
        found = ahocorasick.Automaton()
        for phrase, own in numbers.items():
            found.add_word(phrase, (len(phrase), own))
        found.make_automaton()
        return found

    def search(self, chars: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Pieces and phrases found in a normal text: (number, start, end, edits), one for each place."""
        found = self._edited(chars)
        if self.phrases:
            text = chars.tobytes().decode("utf-32-le", "surrogatepass")
            for last, (length, numbers) in self._automaton.iter(text):
                start, end = last + 1 - length, last + 1
                if not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()):
                    found += [(i, start, end, 0) for i in numbers]
        return found

    def _bands(self, chars: np.ndarray) -> np.ndarray:
        """Bands of diagonals with enough q-grams of a piece, as band times number of pieces plus piece."""
        hashes = gram_hashes(chars)
        at = np.flatnonzero(self.present[hashes >> np.uint32(32 - TABLE_BITS)])
        low = np.searchsorted(self.grams, hashes[at], side="left")
        n = np.searchsorted(self.grams, hashes[at], side="right") - low
        entry = np.arange(n.sum()) + np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) if len(n) else low
        piece = self.piece[entry]
        enough = np.bincount(piece, minlength=len(self.bound)) >= self.bound
        if not enough.any():
            return np.zeros(0, np.int64)
        kept = enough[piece]
        piece, place, position = piece[kept], self.place[entry[kept]], np.repeat(at, n)[kept]
        diagonal = position - place + PIECE_CHARS  # not negative
        band = diagonal // (self.budget[piece] + 1)
        # Each band is two steps wide and starts in the middle of the one before.
        n_pieces = len(self.bound)
        key = np.concatenate([band, band - 1]) * n_pieces + np.concatenate([piece, piece])
        grams = np.unique(key * PIECE_CHARS + np.concatenate([place, place]))
        keys, counts = np.unique(grams // PIECE_CHARS, return_counts=True)
        return keys[counts >= self.bound[keys % n_pieces]]

    def _compare(self, padded: np.ndarray, p: int, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Whether bands from ``starts`` on have enough short q-grams of piece ``p``, and where they hold it whole."""
        passage, width = self.pieces[p], int(self.budget[p]) + 1
        m, span = len(passage), 4 * width + 1
        text = padded[starts[:, None] + np.arange(m + span - 1)]
        same = np.lib.stride_tricks.sliding_window_view(text, span, axis=1) == passage[:, None]
        grams = m - SHORT_Q + 1
        short = np.logical_and.reduce([same[:, i : i + grams] for i in range(SHORT_Q)]).any(axis=2).sum(axis=1)
        whole = same[:, :, width : 3 * width].all(axis=1)
        return short >= grams - SHORT_Q * self.budget[p], [np.flatnonzero(w) + width for w in whole]

    def _edited(self, chars: np.ndarray) -> list[tuple[int, int, int, int]]:
        keys, n_pieces = self._bands(chars), len(self.bound)
        if not len(keys):
            return []
        pieces = keys % n_pieces
        lows = (keys // n_pieces - 1) * (self.budget[pieces] + 1) - PIECE_CHARS  # lowest diagonals
        margin = 2 * PIECE_CHARS
        padded = np.pad(chars, margin, constant_values=0xFFFFFFFF)
        order = np.argsort(pieces, kind="stable")  # bands of one piece together, and rising
        found: list[tuple[int, int, int, int]] = []
        for own in np.split(order, np.flatnonzero(np.diff(pieces[order])) + 1):
            p = int(pieces[own[0]])
            length, width = len(self.pieces[p]), int(self.budget[p]) + 1
            spans: list[tuple[int, int]] = []
            step = max(1, CELLS_AT_ONCE // (length * (4 * width + 1)))
            for part in np.split(own, range(step, len(own), step)):
                near, whole = self._compare(padded, p, lows[part] + margin)
                for i in np.flatnonzero(near).tolist():
                    low = int(lows[part[i]])
                    if _overlaps(spans, low + 2 * width, low + 2 * width + length, 4 * width):
                        continue  # the band before has it
                    places = [(low + at, low + at + length, 0) for at in whole[i].tolist()]
                    if not places:
                        edits, start, end = banded_distance(self.pieces[p], chars, low, low + 4 * width)
                        if edits <= self.budget[p] and not _overlaps(spans, start, end, 4 * width):
                            places = [(start, end, edits)]
                    spans += [(start, end) for start, end, _ in places]
                    found += [(p, *place) for place in places]
        return found


def _word_spans(text: str, found: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """Spans of the words of ``text`` that spans of its normal form touch."""
    if not found:
        return []
    words = [(m.start(), m.end(), len(m.group().lower()) + 1) for m in re.finditer(r"\S+", text)]
    ends = np.cumsum([w[2] for w in words]) - 1
    first = np.searchsorted(ends, [f[1] for f in found], side="right")
    last = np.minimum(np.searchsorted(ends, [f[2] for f in found]), len(words) - 1)
    return [(words[a][0], words[b][1]) for a, b in zip(first.tolist(), last.tolist())]


def leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Where documents (doc_id, text) hold passages of ``benchmark`` (item_id, text).

    One row per place: ``doc_id``, ``item_id``, ``start`` and ``end`` of the words that
    it covers, in code points, and ``edits``.  Passages are searched for in blocks of
    about ``block_chars`` characters, with one pass over the documents for each.
    Those under ``LEAST_CHARS`` characters count word for word only, and not at all if
    they have fewer than ``least_words`` words.

    Null and empty texts hold nothing.
    Repeated documents and items are reported each, null ids are kept, and other columns
    are not read.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_chars))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def scan(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = PassageIndex.build([tuple(r) for r in own.collect()], least_words)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                    places = index.search(codes(normal(text))) if text else []
                    for (piece, _, _, edits), span in zip(places, _word_spans(text, places)):
                        found.append((None if pd.isna(doc_id) else doc_id, index.item_ids[piece], *span, edits))
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "start", "end", "edits"], dtype=object)

        found = rows.mapInPandas(search, LEAKS)
        return found if blocks == 1 else store(found, "leaks")  # so that one index is held at a time

    return reduce(DataFrame.union, map(scan, range(blocks)))
