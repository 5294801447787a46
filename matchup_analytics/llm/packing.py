"""Packing documents into training sequences over several context sizes.

Each document becomes token ids plus an end id.  Whole windows of the longest
context are cut off first.  The rest of a document is routed to the smallest
context size (tier) that holds it.  Rests in the longest tier leave gaps,
which pieces of shorter tiers fill, cut where the gap ends.  A shorter tier
with enough waiting pieces for one step is packed into windows of its own
size.  All windows are full, so nothing is padded, and every step group has
the same number of tokens whatever its context size, but for the last groups of a
task, which hold what is left.

Each task packs the documents it reads and holds a few steps of pieces at a
time, so no document moves between tasks and a task that is run again only
replaces its own sequences.

Defined results for odd input: a NULL or empty text is the end id alone; a
NULL id is carried; repeated rows are packed one by one; other columns are
ignored; an empty table gives no pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

TIERS = (256, 512, 1024, 2048)
# Windows of the longest context in one step; shorter contexts use more windows.
STEP_WINDOWS = 8
PIECES = ("doc_id {}, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long, ids binary")
# Sequence and step numbers count from the task's number times this.
PER_TASK = 1 << 33


class _Packer:
    """Packs the pieces of one task.  A piece is (doc, start, ids, doc_tokens)."""

    def __init__(self, tiers: tuple[int, ...], task: int):
        self.tiers, self.longest = tiers, tiers[-1]
        self.waiting = {t: deque() for t in tiers}
        self.tokens = dict.fromkeys(tiers, 0)
        self.sequence = self.step = task * PER_TASK
        self.steps: dict[int, tuple[int, int]] = {}  # context: step group, its windows so far
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.longest
        for start in range(0, whole, self.longest):
            self._emit([(doc, start, ids[start:start + self.longest], len(ids))])
        if whole < len(ids):
            self._wait((doc, whole, ids[whole:], len(ids)))
            self._pack_full_tiers()

    def _wait(self, piece) -> None:
        tier = next(t for t in self.tiers if len(piece[2]) <= t)
        self.waiting[tier].append(piece)
        self.tokens[tier] += len(piece[2])

    def _take(self, tier: int, most: int):
        """The next waiting piece of a tier, cut to ``most`` tokens; the rest waits again."""
        doc, start, ids, total = self.waiting[tier].popleft()
        self.tokens[tier] -= len(ids)
        if len(ids) > most:
            self._wait((doc, start + most, ids[most:], total))
            ids = ids[:most]
        return doc, start, ids, total

    def _window(self, size: int, order) -> None:
        """Fill one window of ``size`` tokens from the tiers in the given order."""
        pieces, room = [], size
        while room:
            tier = next(t for t in order if self.waiting[t])
            pieces.append(self._take(tier, room))
            room -= len(pieces[-1][2])
            # a long piece starts the window, shorter tiers fill its gap
            order = (*self.tiers[-2::-1], self.longest) if size == self.longest else order
        self._emit(pieces)

    def _pack_full_tiers(self) -> None:
        step = STEP_WINDOWS * self.longest
        longest = self.longest
        while self.tokens[longest] >= step:
            self._window(longest, (longest, *self.tiers[-2::-1]))
        for tier in self.tiers[:-1]:
            if self.tokens[tier] >= 2 * step:  # one step is kept back for gaps
                for _ in range(step // tier):
                    self._window(tier, (tier, *self.tiers[::-1]))

    def finish(self) -> None:
        """Pack what waits; the last tokens go to windows of falling powers of two."""
        size = self.longest
        while left := sum(self.tokens.values()):
            while size > left:
                size //= 2
            self._window(size, self.tiers[::-1])

    def _emit(self, pieces) -> None:
        size = sum(len(p[2]) for p in pieces)
        group, windows = self.steps.get(size, (None, 0))
        if group is None or (windows + 1) * size > STEP_WINDOWS * self.longest:
            group, windows = self.step, 0
            self.step += 1
        self.steps[size] = group, windows + 1
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), total, self.sequence, offset, size, group,
                              ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   doc_id: str = "doc_id", text: str = "text",
                   encode_special_tokens: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's; ``context`` is the length of the sequence; ``ids`` are the
    piece's ids as little-endian unsigned 32-bit integers.  ``tiers`` are
    rising powers of two.
    """
    if sorted(tiers) != list(tiers) or any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be rising powers of two")
    schema = PIECES.format(docs.schema[doc_id].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, encode_special_tokens).encode
        packer = _Packer(tiers, TaskContext.get().partitionId())
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(body.as_py()), end_id).astype("<u4", copy=False)
                packer.add(doc, ids)
                if len(packer.rows) >= 1000:
                    yield _batch(packer, kind)
        packer.finish()
        if packer.rows:
            yield _batch(packer, kind)

    return (docs.select(doc_id, F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(pack, schema))


def _batch(packer: _Packer, kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*packer.rows))
    packer.rows = []
    kinds = [kind, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
    names = [part.split()[0] for part in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
