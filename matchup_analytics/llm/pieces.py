"""Sampled segmentations over a SentencePiece vocabulary, and lossless decoding.

A text has many segmentations into pieces.  Forward filtering adds up the
weight of all ways to reach each position; backward sampling then walks from
the end, choosing every piece in proportion to the weight behind it.  So whole
segmentations are drawn with their exact probability.  Draws depend only on
the seed, the row's id and the place in the text, so a run can be repeated.

Pieces never reach over a blank into earlier text.  A text is cut there into
units; each worker filters a distinct unit once, and backward steps are taken
for all units of a batch together.

Characters without a piece are spelled in byte pieces, which also keeps a
literal ``▁`` apart from the blank it stands for in the vocabulary.

Defined results for odd input: a NULL or empty text has no pieces; a NULL id
draws like an id of its own; repeated rows get equal segmentations; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix

MARK = "▁"
_SWAP = {ord(" "): MARK, ord(MARK): " "}
# Lattice edges a worker remembers before it starts over, at 16 bytes each.
REMEMBERED = 12_000_000
# Texts sampled together.
ROWS = 256
TINY = 1e-150
# Units of up to this many characters are filtered together.
SHORT = 48
# Makes up for the small weights of a short unit's pieces; it cancels out in every share.
PER_CHARACTER = 1e3
# Odd multipliers that turn characters into the key of a piece, and spread the keys.
_CHARACTER, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _key(piece: str) -> int:
    """The key of a piece; the same as `Lattice._edges` works out for a substring."""
    key = 1
    for c in piece:
        key = (key * int(_CHARACTER) + ord(c)) % 2 ** 64
    return key * int(_SPREAD) % 2 ** 64


class Lattice:
    """The vocabulary and the filtered units of one worker.

    A merge vocabulary has ranks and no probabilities: the piece of rank r
    weighs 1 / (r + 2), raised to ``alpha``.  A large ``alpha`` prefers few,
    frequent pieces; 0 draws evenly among all segmentations.
    """

    def __init__(self, model_file: str, alpha: float):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=model_file)
        self.texts, self.weights, self.bytes = [], {}, [0] * 256
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.texts.append(b"")
            else:
                self.texts.append(piece.replace(MARK, " ").encode())
                self.weights[piece] = (i, math.exp(-alpha * math.log(2 - vocabulary.get_score(i))))
        self.single = np.array(self.bytes[:128])
        self.longest = max(map(len, self.weights))
        self.spelled = min(w for _, w in self.weights.values()) / 100
        lone = "\n" if not any("\n" in p and len(p) > 1 for p in self.weights) else ""
        self.cut = re.compile(f" *[^ {lone}]+| +" + (f"|{lone}" if lone else "")).findall
        keys = np.array([_key(p) for p in self.weights], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for i, _ in self.weights.values()])[order]
        self.chances = np.array([w for _, w in self.weights.values()])[order]
        # most substrings are no piece, which one look at the key's first 20 bits tells
        self.starts = np.zeros(1 << 20, bool)
        self.starts[(keys >> np.uint64(44)).astype(np.int64)] = True
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.nodes = 0  # nodes so far; a unit owns one node per character and one more
        # a node's edges follow each other; their running shares end at 1
        self.first, self.share = array("i"), array("d")
        self.piece, self.back = array("i"), array("i")

    def _byte(self, code):
        """The piece of characters that have none: their byte, or for longer ones a negative number.

        A literal mark stands as a blank here, so a blank is no single byte.
        """
        alone = (code < 128) & (code != 32)
        return np.where(alone, self.single[np.where(alone, code, 0)], -1 - code)

    def _filter(self, unit: str) -> int:
        """Forward filtering of one unit; returns its last node."""
        n, base, lookup, longest = len(unit), self.nodes, self.weights.get, self.longest
        total = [1.0] + [0.0] * n
        upto, pieces, backs, firsts = [], [], [], [0]
        for end in range(1, n + 1):
            whole, first = 0.0, len(upto)
            firsts.append(len(self.piece) + first)
            for start in range(end - longest if end > longest else 0, end):
                piece = lookup(unit[start:end])
                if piece:
                    whole += total[start] * piece[1]
                    upto.append(whole)
                    pieces.append(piece[0])
                    backs.append(end - start)
            if not backs or backs[-1] != 1 or first == len(upto):
                whole += total[end - 1] * self.spelled
                upto.append(whole)
                pieces.append(int(self._byte(np.int64(ord(unit[end - 1])))))
                backs.append(1)
            upto[first:] = [w / whole for w in upto[first:]]
            total[end] = whole
            if whole < TINY:  # only ratios within reach of one piece matter
                for i in range(max(0, end - longest), end + 1):
                    total[i] /= TINY
        self.first.extend(firsts)
        self.share.extend(upto)
        self.piece.extend(pieces)
        self.back.extend(backs)
        self.nodes += n + 1
        return base + n

    def _edges(self, units: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the units: unit, end within it, length, piece and weight."""
        codes = np.frombuffer("".join(units).translate(_SWAP).encode("utf-32-le"), "<u4").astype(np.uint64)
        unit = np.repeat(np.arange(len(units)), sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        room = sizes[unit] - place
        at, key, found = np.arange(len(codes)), np.ones(len(codes), np.uint64), []
        for length in range(1, self.longest + 1):
            inside = room[at] >= length
            at, key = at[inside], key[inside]
            if not len(at):
                break
            key = key * _CHARACTER + codes[at + length - 1]
            spread = key * _SPREAD
            maybe = np.flatnonzero(self.starts[(spread >> np.uint64(44)).astype(np.int64)])
            slot = np.minimum(np.searchsorted(self.keys, spread[maybe]), len(self.keys) - 1)
            known = self.keys[slot] == spread[maybe]
            slot, start = slot[known], at[maybe[known]]
            found.append((start, np.full(len(start), length), self.ids[slot], self.chances[slot]))
            if length == 1:
                lone = np.setdiff1d(at, start, assume_unique=True)
                found.append((lone, np.ones(len(lone), int), self._byte(codes[lone].astype(np.int64)),
                              np.full(len(lone), self.spelled)))
        start, length, piece, weight = map(np.concatenate, zip(*found))
        return unit[start], place[start] + length, length, piece, weight

    def _filter_short(self, units: list[str]) -> list[int]:
        """Forward filtering of many short units, position by position; returns their last nodes."""
        sizes = np.array([len(u) for u in units])
        unit, end, length, piece, weight = self._edges(units, sizes)
        first = np.cumsum(sizes + 1) - sizes - 1
        node = first[unit] + end
        order = np.argsort(node * (self.longest + 1) - length)  # longer pieces start earlier
        end, length, piece, node = end[order], length[order], piece[order], node[order]
        weight = weight[order] * PER_CHARACTER ** length
        total = np.zeros(len(units) + sizes.sum())
        total[first] = 1
        share = np.empty(len(node))
        by_end = np.argsort(end, kind="stable")
        for edges in np.split(by_end, np.flatnonzero(np.diff(end[by_end])) + 1):
            share[edges] = total[node[edges] - length[edges]] * weight[edges]
            new = np.flatnonzero(np.diff(node[edges], prepend=-1))
            total[node[edges[new]]] = np.add.reduceat(share[edges], new)
        share /= total[node]
        new = np.flatnonzero(np.diff(node, prepend=-1))
        upto = np.cumsum(share)
        upto -= np.repeat(upto[new] - share[new], np.diff(new, append=len(node)))
        upto[np.append(new[1:], len(node)) - 1] = 1
        firsts = np.zeros(len(total), np.int32)
        firsts[node[new]] = len(self.piece) + new
        self.first.frombytes(firsts.tobytes())
        self.share.frombytes(upto.tobytes())
        self.piece.frombytes(piece.astype(np.int32).tobytes())
        self.back.frombytes(length.astype(np.int32).tobytes())
        last = self.nodes + first + sizes
        self.nodes += len(total)
        return last.tolist()

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Backward sampling of all texts; ``keys`` seed the draws of each."""
        if len(self.piece) > REMEMBERED:
            self.forget()
        cut = [self.cut(t) for t in texts]
        known = self.units
        new = set().union(*cut).difference(known)
        if short := [u for u in new if len(u) <= SHORT]:
            known.update(zip(short, self._filter_short(short)))
        for u in new.difference(short):
            known[u] = self._filter(u.translate(_SWAP))
        lasts = list(map(known.__getitem__, chain.from_iterable(cut)))
        if not lasts:
            return [np.empty(0, np.int32)] * len(texts)
        first, share, piece, back = map(np.asarray, (self.first, self.share, self.piece, self.back))
        counts = np.array([len(u) for u in cut])
        row = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        node = np.array(lasts)
        left = np.fromiter(map(len, chain.from_iterable(cut)), np.int64, len(lasts))
        unit = np.arange(len(row))
        state = mix(keys[row] + place.astype(np.uint64))
        owners, found = [], []
        while len(unit):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            draw = (state >> np.uint64(11)).astype(np.float64) / 2.0 ** 53
            edge = first[node]
            behind = np.flatnonzero(share[edge] <= draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[share[edge[behind]] <= draw[behind]]
            owners.append(unit)
            found.append(piece[edge])
            step = back[edge]
            node, left = node - step, left - step
            on = left > 0
            unit, node, left, state = unit[on], node[on], left[on], state[on]
        # pieces were found from the end of each unit: put them in text order
        steps = np.repeat(np.arange(len(owners)), [len(o) for o in owners])
        owners, found = np.concatenate(owners), np.concatenate(found)
        order = np.lexsort((-steps, owners))
        owners, found = owners[order], found[order]
        per_row = np.split(found, np.searchsorted(row[owners], np.arange(1, len(texts))))
        return [self._spell(ids) if len(ids) and ids.min() < 0 else ids for ids in per_row]

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Write characters without a piece as byte pieces."""
        out = []
        for i in ids.tolist():
            if i >= 0:
                out.append(i)
            else:
                out += [self.bytes[b] for b in chr(-1 - i).translate(_SWAP).encode()]
        return np.array(out, dtype=np.int32)

    def decode(self, ids) -> str:
        """The text of the pieces."""
        return b"".join([self.texts[i] for i in ids]).decode()


@functools.lru_cache(maxsize=1)
def lattice(model_file: str, alpha: float) -> Lattice:
    """The worker's lattice for a model file, loaded once."""
    return Lattice(model_file, alpha)


def sample_pieces(docs: DataFrame, model_file: str, alpha: float = 1.0, seed: int = 11,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, pieces``: one sampled segmentation of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file, alpha)
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                keys = mix(batch.column(1).to_numpy().view(np.uint64))
                found = model.sample(batch.column(2).to_pylist(), keys)
                ends = np.cumsum([0, *map(len, found)])
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pieces], ["doc_id", "pieces"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(doc_id, F.xxhash64(F.lit(seed), doc_id).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, pieces array<int>")


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, pieces``: the exact texts that were segmented."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.array(lattice(model_file, 1.0).texts, dtype=object)
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                pieces = batch.column(1)
                flat = texts[pieces.flatten().to_numpy()]
                ends = np.cumsum([0, *(len(p) if p else 0 for p in pieces)])
                found = [b"".join(flat[a:b]).decode() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())],
                                                 ["doc_id", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")
