"""Token ids of whole texts, encoding each distinct word once.

A pre-tokenizer never joins characters across the boundary between a printable character and a
following space, or between a letter and a following mark such as a comma, so a text can be cut
there and its pieces encoded on their own with the same result. Most pieces repeat, so only distinct ones reach the tokenizer.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from carelake.llm.arrow_text import binary_array, flat_text, ranges

LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
#: ASCII marks, but for the apostrophe, which may belong to the letters after it.
MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])

#: Distinct pieces remembered between batches; beyond it, only those that came up again stay.
REMEMBERED = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Piece boundaries: text starts, spaces after a printable character, marks after an ASCII letter.

    After a non-ASCII byte only two-byte letters (U+00C0 and up) allow a cut, as longer sequences
    include Unicode spaces, which belong to the following run of white space.
    """
    cut = data == 0x20
    before = data[:-1]
    printable = (before > 0x20) & (before < 0x7F)
    lead = np.zeros(len(before), bool)
    lead[1:] = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut[1:] &= printable | ((before >= 0x80) & lead)
    cut[1:] |= LETTER[before] & MARK[data[1:]]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TokenEncoder:
    """Encodes text columns with one tokenizer file; special tokens' strings are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.index: dict[bytes, int] = {}
        self.ids = [np.empty(0, np.uint32)]
        self.lengths = [np.empty(0, np.int64)]
        self.again = np.empty(0, bool)

    def _forget(self) -> None:
        """Keep the pieces met in more than one batch since the last time, as most others never return."""
        kept = np.flatnonzero(self.again)
        lengths, pieces = self.lengths[0], list(self.index)
        self.index = {pieces[k]: i for i, k in enumerate(kept.tolist())}
        self.ids = [self.ids[0][ranges((np.cumsum(lengths) - lengths)[kept], lengths[kept])]]
        self.lengths = [lengths[kept]]
        self.again = np.zeros(len(kept), bool)

    def _places(self, pieces: list[bytes]) -> np.ndarray:
        """The remembered number of each distinct piece, after encoding those not seen before."""
        if len(self.index) > REMEMBERED:
            self._forget()
        known = len(self.index)
        new = [p for p in pieces if p not in self.index]
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            for start in range(0, len(new), 20_000):
                part = [p.decode() for p in new[start : start + 20_000]]
                coded = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                lengths = np.fromiter(map(len, coded), np.int64, len(coded))
                self.lengths.append(lengths)
                self.ids.append(np.fromiter((i for ids in coded for i in ids), np.uint32, int(lengths.sum())))
            self.ids, self.lengths = [np.concatenate(self.ids)], [np.concatenate(self.lengths)]
            self.again = np.append(self.again, np.zeros(len(new), bool))
        places = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        self.again[places[places < known]] = True
        return places

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``end_id``, and each text's id count.

        Nulls count as empty texts, which hold the end id alone.
        """
        data, offsets = flat_text(column)
        n = len(offsets) - 1
        if not len(data):
            return np.full(n, end_id, np.uint32), np.ones(n, np.int64)
        cuts = _cuts(data, offsets)
        coded = binary_array(data, np.append(cuts, len(data))).dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        lengths = self.lengths[0]
        starts = np.cumsum(lengths) - lengths
        body = self.ids[0][ranges(starts[place], lengths[place])]
        before = np.concatenate([[0], np.cumsum(lengths[place])])
        counts = np.diff(before[np.searchsorted(cuts, offsets)])
        out = np.full(len(body) + n, end_id, np.uint32)
        out[np.arange(len(body)) + np.repeat(np.arange(n), counts)] = body
        return out, counts + 1


@cache
def token_encoder(path: str) -> TokenEncoder:
    """One encoder per worker process, so that its memory serves all tasks the process runs."""
    return TokenEncoder(path)
