"""Packing of tokenised documents into fixed-length training sequences.

Documents are laid end to end in the order in which their partition holds them
and cut into windows of at most ``length`` tokens.  A dynamic programme picks
the cuts: a window that is not full costs its padding, a cut costs nothing at a
document's end, a little after a sentence and more inside a long sentence.  The
best predecessor of a cut is the smallest ``cost + position`` within one window
length, which a monotone queue yields in constant time.  To bound memory, the
cheapest chain is fixed after every ``COMMIT_TOKENS`` tokens.

Every partition packs its own rows, so nothing is shuffled, a lost task repeats
with the same result, and only the last window of a partition is left short.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
SENTENCE_PENALTY = 8
INSIDE_PENALTY = 64
INSIDE_STEP = 64  # cuts inside a sentence stand this many tokens apart
COMMIT_TOKENS = 1 << 18  # pieces are passed on whenever so many tokens wait

SPECIAL = "<|endoftext|>"
# A run of white space this long is more than the pattern below can look through.
LONG_SPACE = 100_000
WHITE_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
_PIECES_ARROW = pa.schema(
    [(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in PIECES.split(", "))]
)


class BytePairTokenizer:
    """Byte-level BPE read from a rank file, with what its tokens say about sentence borders."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            self._ranks = ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        special = {SPECIAL: len(ranks)}
        self._bpe = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        texts = [text for text, _ in sorted(ranks.items(), key=lambda x: x[1])] + [b""]
        self.ends_sentence = np.array([t.endswith((b".", b"!", b"?", b"\n")) for t in texts])
        self.starts_word = np.array([t[:1].isspace() for t in texts])

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """The same vocabulary applied to a text as one word."""
        return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; the special token's own string counts as that token."""
        allowed = {SPECIAL} if SPECIAL in text else set()
        parts, at = [], 0
        for run in WHITE_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # Only the last character of a run can belong to the word that follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(SPECIAL, run.end()))
            parts.append(self._bpe.encode_to_numpy(text[at : run.start()], allowed_special=allowed, disallowed_special=()))
            parts.append(self._unsplit.encode_to_numpy(text[run.start() : end], disallowed_special=()))
            at = end
        parts.append(self._bpe.encode_to_numpy(text[at:], allowed_special=allowed, disallowed_special=()))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


_TOKENIZERS: dict[str, BytePairTokenizer] = {}


def tokenizer(ranks_path: str) -> BytePairTokenizer:
    """The tokenizer of a rank file, loaded once per Python worker."""
    if ranks_path not in _TOKENIZERS:
        _TOKENIZERS[ranks_path] = BytePairTokenizer(ranks_path)
    return _TOKENIZERS[ranks_path]


class WindowCuts:
    """The dynamic programme over possible cuts, fed in order of position."""

    def __init__(self, length: int):
        self.length = length
        self._start(0)

    def _start(self, at: int) -> None:
        self.position, self.previous, self.penalties = [at], [-1], [0]
        self._queue: deque[tuple[int, int]] = deque([(at, 0)])  # (cost + position, index), both rising

    def feed(self, positions: list[int], penalties: list[int]) -> None:
        """Add cuts; neighbours must stand at most one window length apart."""
        queue, length, index = self._queue, self.length, len(self.position)
        where, previous = self.position, self.previous
        self.penalties.extend(penalties)
        for at, penalty in zip(positions, penalties):
            while where[queue[0][1]] < at - length:
                queue.popleft()
            best, i = queue[0]
            where.append(at)
            previous.append(i)
            key = best + penalty + length  # the cost so far is this less the position
            while queue and queue[-1][0] >= key:
                queue.pop()
            queue.append((key, index))
            index += 1

    def settle(self, final: bool = False) -> list[int]:
        """Fix the cheapest chain of cuts up to the last window and go on from its end.

        Returns the positions of these cuts, first the start.  ``final`` ends the
        chain at the last cut.
        """
        if final:
            at = len(self.position) - 1
        else:
            at = min(self._queue, key=lambda entry: entry[0] - self.position[entry[1]])[1]
        cuts, i = [], at
        while i >= 0:
            cuts.append(self.position[i])
            i = self.previous[i]
        rest = self.position[at + 1 :], self.penalties[at + 1 :]
        self._start(self.position[at])
        self.feed(*rest)
        return cuts[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts inside and after one document, as tokens before them, and their penalties.

    A sentence ends with a token of ``ends`` before one of ``starts`` or after a
    line feed; sentences longer than two steps may also be cut inside.
    """
    n = len(ids)
    after = np.flatnonzero(ends[ids[: n - 2]] & starts[ids[1 : n - 1]]) + 1 if n > 2 else np.zeros(0, np.int64)
    cuts = np.append(after, n)
    penalties = np.full(len(cuts), SENTENCE_PENALTY)
    penalties[-1] = 0
    before = np.append(0, cuts[:-1])
    long = np.flatnonzero(cuts - before > 2 * INSIDE_STEP)
    if len(long):
        inside = np.concatenate([np.arange(before[k] + INSIDE_STEP, cuts[k], INSIDE_STEP) for k in long])
        cuts = np.concatenate([cuts, inside])
        penalties = np.concatenate([penalties, np.full(len(inside), INSIDE_PENALTY)])
        order = np.argsort(cuts, kind="stable")
        cuts, penalties = cuts[order], penalties[order]
    return cuts, penalties


def _pack_partition(batches: Iterator[pa.RecordBatch], ranks_path: str, length: int) -> Iterator[pa.RecordBatch]:
    bpe = tokenizer(ranks_path)
    cuts = WindowCuts(length)
    waiting: deque[tuple[int | None, int, int, bytes]] = deque()  # doc_id, first position, tokens, ids
    total, done = 0, 0
    sequence = TaskContext.get().partitionId() << 33

    def pieces(borders: list[int]) -> pa.RecordBatch:
        nonlocal sequence
        rows: list[tuple] = []
        for low, high in zip(borders, borders[1:]):
            at = low
            while at < high:
                doc_id, first, tokens, ids = waiting[0]
                stop = min(high, first + tokens)
                part = ids[4 * (at - first) : 4 * (stop - first)]
                rows.append((doc_id, at - first, stop - at, part, tokens, sequence, at - low))
                at = stop
                if stop == first + tokens:
                    waiting.popleft()
            sequence += 1
        columns = list(zip(*rows)) or [()] * len(_PIECES_ARROW)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, _PIECES_ARROW)], schema=_PIECES_ARROW
        )

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(bpe.encode(text.as_py() or ""), np.uint32(END_ID))
            tokens = len(ids)
            at, penalties = possible_cuts(ids, bpe.ends_sentence, bpe.starts_word)
            cuts.feed((at + total).tolist(), penalties.tolist())
            waiting.append((doc_id, total, tokens, ids.astype("<u4").tobytes()))
            total += tokens
            if total - done > COMMIT_TOKENS:
                borders = cuts.settle()
                done = borders[-1]
                yield pieces(borders)
    yield pieces(cuts.settle(final=True))


def pack(
    docs: DataFrame,
    ranks_path: str | None = None,
    length: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``ranks_path`` is a byte-level BPE rank file (default: ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names), readable on every executor.
    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the closing id), ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text is a piece that holds only the closing id.  Repeated rows
    are packed once each, null ids are kept, other columns are not read, and an
    empty table gives an empty result.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _pack_partition(batches, path, length), PIECES)
