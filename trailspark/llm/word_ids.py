"""Token ids of many texts at once, with each distinct word encoded once.

A tokenizer that never joins text across a word's beginning gives a word the same ids wherever it stands. So
texts are cut into words within Arrow's memory, the words are numbered, and the ids of each text are gathered by
its words' numbers; no word of a text becomes a Python object. Words stay known from one call to the next, up to a
fixed number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is still worked on whole.
SLICE_BYTES = 1 << 21
MAX_KNOWN_WORDS = 1 << 19


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a string array with about ``SLICE_BYTES`` each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins, with the end of the last."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


class WordIds:
    """The ids of texts by those of their words.

    ``word_starts`` marks where words begin, given the bytes of the texts. ``encode`` takes distinct words as
    bytes, one after another, with their offsets, and returns their ids likewise.
    """

    def __init__(self, word_starts: Callable[[np.ndarray], np.ndarray],
                 encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.word_starts, self.encode = word_starts, encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's begin, for texts as given by :func:`text_bytes`."""
        begins = self.word_starts(data)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        bounds = np.append(starts, len(data))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        numbered = words.dictionary_encode()
        known = self._places(numbered.dictionary)[numbered.indices.to_numpy()]
        sizes = np.diff(self.offsets)[known]
        found = gather(self.ids, self.offsets[known], sizes)
        return found, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]

    def _places(self, words: pa.Array) -> np.ndarray:
        """The numbers of distinct words among the known ones, once the new ones are known too."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        places = pc.index_in(words, value_set=self.known)
        new = places.is_null().to_numpy(zero_copy_only=False)
        places = pc.fill_null(places, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        places[new] = len(self.known) + np.arange(new.sum())
        if new.any():
            added = words.filter(pa.array(new))
            bounds = np.frombuffer(added.buffers()[1], np.int64)[:len(added) + 1]
            ids, offsets = self.encode(np.frombuffer(added.buffers()[2] or b"", np.uint8)[:bounds[-1]], bounds)
            self.known = pa.concat_arrays([self.known, added])
            self.offsets = np.append(self.offsets, self.offsets[-1] + offsets[1:])
            self.ids = np.append(self.ids, ids.astype(np.int32))
        return places
