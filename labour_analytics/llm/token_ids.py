"""Token ids of whole texts, from a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from labour_analytics.llm.text_arrays import INK, as_texts

VOCABULARY = "byte_bpe_50k.json"
#: Memory for known words, about; when half of it is full, words not met since the last time are forgotten.
MOST_BYTES = 190_000_000
#: What a word takes besides its characters and ids.
WORD_BYTES = 180
#: Longer words, such as whole sentences of a language without spaces, are not remembered.
LONGEST_WORD = 64

_BYTES = np.arange(256)
_STOPS = np.isin(_BYTES, list(b".,;:!?"))
_ASCII_LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
#: White space beyond ASCII, as the number that its UTF-8 bytes make.
_WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]
#: What the tokenizer never splits before it looks for pairs: letters, digits or stops, after a space or not.
_UNSPLIT = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[.,;:!?]+)")


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the tokenizer always splits, whatever stands around them; text starts are among them.

    They lie before white space that follows something else, after a single
    line feed, and between a letter and a stop.
    """
    starts = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(~INK[data[1:]] & (data[:-1] > 32)) + 1
    wide = np.flatnonzero(data[at - 1] >= 128)
    last = at[wide]
    two = data[last - 2].astype(np.int64) << 8 | data[last - 1]
    white = np.isin(two, _WIDE_SPACES) | np.isin(data[last - 3].astype(np.int64) << 16 | two, _WIDE_SPACES)
    starts[at] = True
    starts[last[white]] = False
    starts[offsets] = True
    feeds = np.flatnonzero(starts[:-1] & (data == 10))
    feeds = feeds[feeds + 1 < len(data)] + 1
    starts[feeds[(data[feeds] > 32) & (data[feeds] < 127)]] = True
    at = np.flatnonzero(_STOPS[data[1:]]) + 1
    before = data[at - 1]
    accented = (data[at - 2] == 0xC3) & (before != 0x97) & (before != 0xB7)
    starts[at[_ASCII_LETTERS[before] | accented]] = True
    return np.flatnonzero(starts[:-1])


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, and remembers the ids of each word.

    Texts are cut only where the tokenizer splits them in any case, so the ids of a
    text are those of its words.  Each different word of some texts is looked up
    once.  The strings of special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # The model's characters for bytes: their own where that can be printed, else the next free one from 256 on.
        own = np.isin(_BYTES, [ord(c) for c in ByteLevel.alphabet()])
        self.shown = np.where(own, _BYTES, 255 + np.cumsum(~own)).astype("<u2")
        self.known: dict[str, dict[str, bytes]] = {"lately": {}, "before": {}}
        self.held = 0

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that aren't known."""
        plain, other = [], []
        for w in words:
            (plain if _UNSPLIT.fullmatch(w) else other).append(w)
        flat: list[int] = []
        ends = [0]
        for w in self._as_shown(plain):
            flat += [t.id for t in self.model.tokenize(w)]
            ends.append(len(flat))
        for found in self.tokenizer.encode_batch_fast(other, add_special_tokens=False):
            flat += found.ids
            ends.append(len(flat))
        ids = np.array(flat, "<u4").tobytes()
        return {w: ids[4 * a : 4 * b] for w, a, b in zip(plain + other, ends, ends[1:])}

    def _as_shown(self, words: list[str]) -> list[str]:
        """Words without line feeds, in the model's characters."""
        data = np.frombuffer("\n".join(words).encode(), np.uint8)
        return self.shown[data].tobytes().decode("utf-16-le").split(chr(self.shown[10])) if words else []

    def _look_up(self, words: list[str]) -> list[bytes]:
        lately, before = self.known.values()
        missing = [w for w in words if w not in lately]
        again = {w: before[w] for w in missing if w in before}
        new = again | self._learn([w for w in missing if w not in again])
        lately.update(new)
        out = list(map(lately.__getitem__, words))
        for w, ids in new.items():
            if len(w) > LONGEST_WORD:
                del lately[w]
            else:
                self.held += WORD_BYTES + len(w) + len(ids)
        if self.held > MOST_BYTES // 2:
            self.known, self.held = {"lately": {}, "before": lately}, 0
        return out

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and ends among them; null counts as empty."""
        texts = as_texts(column, lower=False)
        if not len(texts.data):
            return np.zeros(0, "<u4"), np.zeros(len(texts.offsets), np.int64)
        starts = _word_starts(texts.data, texts.offsets)
        ends = np.append(starts, len(texts.data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(texts.data)]).dictionary_encode()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        length = sizes[word]
        total = np.append(0, np.cumsum(length))
        place = np.repeat((np.cumsum(sizes) - sizes)[word] - total[:-1], length) + np.arange(total[-1])
        return ids[place], total[np.searchsorted(starts, texts.offsets)]

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        ids, ends = self.encode_column(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        held, ends = ids.tobytes(), (4 * ends).tolist()
        return [held[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return Encoder(path)
