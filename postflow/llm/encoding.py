"""Encode text columns with a given tokenizer, each distinct piece of text only once.

Texts are cut where no token can cross, mostly before the space in front of a
word.  Arrow finds the distinct pieces of a batch, the tokenizer encodes those
that this Python worker has not met yet, and the ids of all texts are gathered
from the results.  The tokenizer's file is read on the driver and sent along, so
executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from postflow.llm.words import BLOCK, row_slices, utf8

SLICE = 4 * BLOCK  # bytes of text encoded together
REMEMBERED = 128 * BLOCK  # bytes that a worker keeps for the distinct pieces it has met
PIECE = 120  # bytes that a piece takes besides its text

# Bytes that start a visible character which joins with nothing before it: visible ASCII, and the first byte of U+00C0 to U+00FF.
_PLAIN = np.zeros(256, bool)
_PLAIN[33:127] = _PLAIN[0xC3] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = _PLAIN & ~_LETTER
_SIGN[48:58] = _SIGN[39] = _SIGN[0xC3] = False  # digits; the apostrophe of contractions


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Token ids of text columns.  ``encode`` maps a list of texts to their lists of ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spaces_only: bool, special: bytes | None):
        self.encode, self.spaces_only, self.special = encode, spaces_only, special
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.first, self.length, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & _PLAIN[data[2:]]
        if self.spaces_only:
            cut[1:-1] &= _PLAIN[data[:-1]] & (data[:-1] != 0xC3)
            cut[offsets[1:] - 1] = False  # a space at the end stays with its text
        else:
            cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        if self.special is not None:  # such texts are encoded whole
            text, at = data.tobytes(), -1
            while (at := text.find(self.special, at + 1)) >= 0:
                row = int(np.searchsorted(offsets, at, "right"))
                cut[offsets[row - 1] : offsets[row]] = False
                at = int(offsets[row]) - 1
        cut[offsets] = True
        cut[-1] = True
        return np.flatnonzero(cut)

    def _numbers(self, data: np.ndarray, cuts: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The number of each piece among those remembered; pieces not met before are encoded."""
        begin = cuts[:-1]
        if self.spaces_only:  # the library puts a space before every text by itself
            begin = begin + ~whole
            kept = np.ones(len(data), bool)
            kept[cuts[:-1][~whole]] = False
            data, ends = data[kept], np.cumsum(np.r_[0, cuts[1:] - begin])
        else:
            ends = cuts
        pieces = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > REMEMBERED:
            self._forget()
        new = [x for x in distinct if x not in self.known]
        self.held += PIECE * len(new) + sum(map(len, new))
        if new:
            ids = self.encode([x.decode("utf-8", "replace") for x in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            self.ids = np.concatenate([self.ids, *(np.array([i for x in ids[k : k + 10_000] for i in x], np.int32) for k in range(0, len(ids), 10_000))])
            self.length = np.concatenate([self.length, length])
            self.first = np.r_[0, np.cumsum(self.length)]
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        return np.diff(self._run(data, offsets)[1])

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        cuts = self._cuts(data, offsets)
        numbers = self._numbers(data, cuts, np.isin(cuts[:-1], offsets))
        return numbers, np.r_[0, np.cumsum(self.length[numbers])][np.searchsorted(cuts, offsets)]

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one more at the end)."""
        numbers, first = self._run(data, offsets)
        length = self.length[numbers]
        shift = np.repeat(self.first[numbers] - (np.cumsum(length) - length), length)
        return self.ids[shift + np.arange(len(shift))], first


_encoders: dict[bytes, Encoder] = {}


def encoder(model: bytes) -> Encoder:
    """This worker's encoder for the content of a tokenizer file (JSON, or else a SentencePiece model)."""
    name = hashlib.sha256(model).digest()
    if name not in _encoders:
        if model[:1] == b"{":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(model.decode())
            _encoders[name] = Encoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], False, b"<|")
        else:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=model)
            _encoders[name] = Encoder(lambda texts: processor.encode(texts, num_threads=1), True, None)
    return _encoders[name]


def read_model(path: str) -> bytes:
    return Path(path).read_bytes()


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with about equally many bytes in column ``text``, with these bytes and where each row starts."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for low, high in row_slices(offsets, SLICE):
            yield batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
