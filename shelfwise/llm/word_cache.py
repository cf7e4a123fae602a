"""Token ids of whole texts from the ids of their distinct words.

For tokenizers that never join or look across white space, a text's ids are
those of its words in a row. Each Python worker encodes a word once and keeps
its ids in a bounded memory.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfwise.llm.text_windows import Words, text_buffers, words_of

#: Words remembered by a worker, about 30 bytes each; beyond that it starts anew.
REMEMBERED = 400_000
_COUNT_BITS = 32


class WordCache:
    """``encode`` maps one word (text) to its ids, ``split`` finds the words of texts."""

    def __init__(self, encode: Callable[[str], list[int]], split: Callable[[pa.Array], Words] = words_of):
        self.encode, self.split = encode, split
        self.forget()

    def forget(self) -> None:
        self.keys, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.flat = array("I")

    def _places(self, texts: pa.Array, words: Words, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First of its ids in ``flat`` and number of ids, in one number, of each distinct word; ``at`` is one place of it."""
        if len(self.keys) > REMEMBERED:
            self.forget()
        spot = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = spot < len(self.keys)
        new[inside] = self.keys[spot[inside]] != keys[inside]
        new = np.flatnonzero(new)
        if len(new):
            data, found = text_buffers(texts)[0], np.empty(len(new), np.int64)
            for i, (start, end) in enumerate(zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())):
                own = self.encode(data[start:end].tobytes().decode())
                found[i] = len(self.flat) << _COUNT_BITS | len(own)
                self.flat.extend(own)
            self.places = np.insert(self.places, spot[new], found)
            self.keys = np.insert(self.keys, spot[new], keys[new])
        return self.places[np.searchsorted(self.keys, keys)]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        words = self.split(texts)
        keys, at, spot = np.unique(words.hashes, return_index=True, return_inverse=True)
        places = self._places(texts, words, keys, at)[spot]
        start, counts = places >> _COUNT_BITS, places & ((1 << _COUNT_BITS) - 1)
        total = np.concatenate(([0], np.cumsum(counts)))
        flat = np.frombuffer(self.flat, np.uint32) if len(self.flat) else np.empty(0, np.uint32)
        return flat[np.repeat(start - total[:-1], counts) + np.arange(total[-1])], np.diff(total[words.first])
