"""Token ids of whole texts, with the pieces between blanks encoded once.

Byte-level BPE splits a text before it merges anything, and it always splits
in front of a blank that is followed by other text.  The ids of a text are
therefore the ids of its blank-separated pieces in a row, and a worker that
remembers frequent pieces looks most of a text up.  Tokenizers that split in
another way encode the whole text at once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# Pieces a worker remembers, at about 200 bytes each; later ones are encoded every time.
REMEMBERED = 400_000
# A blank followed by another blank or nothing: such a text is cut with care.
_LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
# The common shapes of a piece: a word, then punctuation, a line end and the next word.  Letters
# end where punctuation starts, so each part has ids of its own.
_L = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"
_PARTS = re.compile(f"({_L}+)([-.,:;!?*#$%&|]{{0,9}}\n?)({_L}*)").fullmatch
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class _Pieces(dict):
    """The ids of pieces by their text, encoded at first sight."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one tokenizer file.

    A special token's text inside a document is encoded like any other text, or
    gives the token's own id if ``encode_special_tokens`` is false.
    """

    def __init__(self, path: str, encode_special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = encode_special_tokens
        self.tokenize = self.tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (not spec.get("normalizer") and spec["model"].get("type") == "BPE"
                         and all(split.get(k) == v for k, v in BYTE_LEVEL.items()))
        # texts with such tokens are split there first, so they are encoded whole
        self.special = [] if encode_special_tokens else [
            t["content"] for t in spec.get("added_tokens", ()) if t["special"]]
        self.letters = _byte_letters()
        self.known = _Pieces(self._piece)
        self.marks: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, dtype=self.dtype)

    def _word(self, word: str) -> bytes:
        """The ids of letters that may follow one blank; such text is not split before merging."""
        if word.isascii():
            letters = word.replace(" ", self.letters[32])
        else:
            letters = word.encode().decode("latin-1").translate(self.letters)
        return array(self.dtype.char, [t.id for t in self.tokenize(letters)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece together with the blank in front of it."""
        parts = _PARTS(piece)
        if not parts:
            return self._whole(" " + piece).tobytes()
        word, marks, after = parts.groups()
        ids = self.known.get(word) or self._word(" " + word)
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self._whole(marks).tobytes()
            ids += self.marks[marks]
        return ids + self._word(after) if after else ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, in the smallest unsigned type that holds them."""
        if not text:
            return np.empty(0, dtype=self.dtype)
        if not self.by_piece or any(t in text for t in self.special):
            return self._whole(text)
        pieces = _CUT.split(text) if _LOOSE_BLANK.search(text) else text.split(" ")
        # nothing stands in front of the first piece, so it is encoded by itself
        head = self._whole(pieces[0]).tobytes()
        tail = b"".join(map(self.known.__getitem__, pieces[1:]))
        return np.frombuffer(head + tail, dtype=self.dtype)


@functools.lru_cache(maxsize=2)
def encoder(path: str, encode_special_tokens: bool = True) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path, encode_special_tokens)
