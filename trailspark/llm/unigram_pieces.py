"""SentencePiece encoding and decoding: Unigram segmentation over a double-array trie.

A model file gives the pieces with their log scores. A text's spaces become the marker ``▁``, one more
marker goes in front, and the segmentation with the highest total score is found by Viterbi search: the
trie lists the pieces that begin at each character, and each place in the text keeps its best way there.
A character that no piece covers is written as one piece per UTF-8 byte. Of equally good segmentations,
the one whose last piece is longest is taken.

Between two bytes that no piece has side by side, such as a letter and the next word's marker, a text can be
cut and each part solved alone. Different parts are solved once, many at a time, in arrays. In these, a marker
is a single byte, that of the space it stands for.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from trailspark.llm.word_ids import WordIds, gather, text_bytes, text_slices

MARKER = "▁"
_SPACE = ord(" ")
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
#: Cuts of more bytes are searched one by one, so that the arrays for the others stay small.
LONG_WORD_BYTES = 96


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            shift += 7
            at += 1
            if message[at - 1] < 128:
                return value, at

    at = 0
    while at < len(message):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        elif key & 7 == 2:
            size, at = varint(at)
            value, at = message[at:at + size], at + size
        else:
            size = 8 if key & 7 == 1 else 4
            value, at = message[at:at + size], at + size
        yield key >> 3, value


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte strings in two arrays: from state ``s``, byte ``b`` leads to ``base[s] + b + 1`` if that
    slot's ``check`` is ``s``. ``value`` is the number of the string that ends at a state, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, strings: dict[bytes, int]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for string, number in strings.items():
            node = 0
            for byte in string:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        # Where a node's children lie doesn't depend on where the node itself lies, so those with many
        # children are placed first, and single children fill the gaps.
        free = np.ones(3 * len(children) + 2048, bool)
        free[:257] = False
        base = np.zeros(len(children), np.int32)
        at, width = 0, 1024
        for node in sorted((n for n, c in enumerate(children) if len(c) > 1), key=lambda n: -len(children[n])):
            codes = np.array(list(children[node]), np.int32) + 1
            while not (fits := np.logical_and.reduce([free[at + c:at + c + width] for c in codes])).any():
                at += width // 2
            base[node] = at + int(fits.argmax())
            free[base[node] + codes] = False
        single = np.array([n for n, c in enumerate(children) if len(c) == 1], np.int32)
        codes = np.array([next(iter(children[n])) for n in single], np.int32)
        base[single] = np.flatnonzero(free)[:len(single)] - codes - 1
        slot = np.zeros(len(children), np.int32)
        check, value = np.full(len(free), -1, np.int32), np.full(len(free), -1, np.int32)
        for node, below in enumerate(children):
            for byte, child in below.items():
                slot[child] = base[node] + byte + 1
                check[slot[child]] = slot[node]
        value[slot] = ends
        placed = np.zeros(len(free), np.int32)
        placed[slot] = base
        return cls(placed, check, value)


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model file: their texts as bytes, their scores, a trie of the searchable ones."""

    digest: str
    pieces: tuple[bytes, ...]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie

    @classmethod
    def parse(cls, model_file: bytes) -> PieceModel:
        """Read a ``.model`` file's content. It must have a piece for every byte."""
        pieces, scores, searchable, byte_ids = [], [], {}, np.full(256, -1, np.int32)
        for number, entry in _fields(model_file):
            if number != 1:
                continue
            field = dict(_fields(entry))
            text, kind = field[1], field.get(3, _NORMAL)
            scores.append(struct.unpack("<f", field[2])[0] if 2 in field else 0.0)
            if kind == _BYTE:
                value = int(text[3:-1], 16)
                byte_ids[value] = len(pieces)
                text = bytes([value])
            elif kind in (_NORMAL, _USER_DEFINED):
                searchable[text.replace(MARKER.encode(), b" ")] = len(pieces)
            else:
                text = b""
            pieces.append(text)
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces")
        return cls(hashlib.sha256(model_file).hexdigest(), tuple(pieces), np.array(scores), byte_ids, DoubleArrayTrie.build(searchable))


class PieceEncoder:
    """Encodes and decodes texts with a :class:`PieceModel`."""

    def __init__(self, model: PieceModel):
        self.model = model
        searchable = model.trie.value[model.trie.value >= 0]
        self.unknown_score = float(model.scores[searchable].min()) - 10.0
        self.joined = np.zeros(1 << 16, bool)
        for i in np.unique(model.trie.value[model.trie.value >= 0]):
            piece = np.frombuffer(model.pieces[i].replace(MARKER.encode(), b" "), np.uint8)
            self.joined[piece[:-1].astype(np.uint16) << 8 | piece[1:]] = True
        self.words = WordIds(self._word_starts, self._encode_words)
        texts = [p.replace(MARKER.encode(), b" ") for p in model.pieces]
        self.piece_sizes = np.array([len(t) for t in texts])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text, as lists; none for a null or empty text."""
        data, offsets = text_bytes(self._with_markers(texts))
        ids, starts = self.words.ids_of(data, offsets)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))

    @staticmethod
    def _with_markers(texts: pa.Array) -> pa.Array:
        """Texts with markers as spaces and one more in front, where there is a text."""
        texts = pc.fill_null(pc.replace_substring(texts, MARKER, " "), "")
        return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """A word begins at every character that no piece joins to the byte before it."""
        starts = (data & 0xC0) != 0x80
        starts[1:] &= ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return starts

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        short = lengths <= LONG_WORD_BYTES
        groups = [np.flatnonzero(short), *np.flatnonzero(~short)[:, None]]
        found, sizes = [], np.zeros(len(lengths), np.int64)
        for words in groups:
            if len(words):
                ids, sizes[words] = self._search(gather(data, offsets[words], lengths[words]), lengths[words])
                found.append(ids)
        order = np.concatenate(groups)
        starts = np.zeros(len(lengths), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return gather(np.concatenate(found), starts, sizes), np.append(0, np.cumsum(sizes))

    def _search(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the best segmentation of each word, one after another, and their numbers."""
        trie, scores = self.model.trie, self.model.scores
        ends = np.cumsum(lengths)
        offset = np.arange(len(data)) - np.repeat(ends - lengths, lengths)
        word_end = np.repeat(ends, lengths)
        is_start = (data & 0xC0) != 0x80
        starts = np.flatnonzero(is_start)
        next_start = np.append(starts[1:], len(data))

        # All pieces that begin at any character: walk the trie from all of them at once.
        begin, state, at = starts, np.zeros(len(starts), np.int64), starts
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(begin):
            step = trie.base[state] + data[at] + 1
            ok = trie.check[step] == state
            begin, state, at = begin[ok], step[ok].astype(np.int64), at[ok] + 1
            piece = trie.value[state]
            ends_here = piece >= 0
            found.append((begin[ends_here], at[ends_here], piece[ends_here]))
            inside = at < word_end[begin]
            begin, state, at = begin[inside], state[inside], at[inside]
        begin, end, piece = (np.concatenate(x) for x in zip(*found))
        single = np.zeros(len(data) + 1, bool)
        char_end = np.zeros(len(data) + 1, np.int64)
        char_end[starts] = next_start
        single[begin[end == char_end[begin]]] = True
        unknown = starts[~single[starts]]
        begin = np.concatenate([begin, unknown])
        end = np.concatenate([end, char_end[unknown]])
        score = np.concatenate([scores[piece], np.full(len(unknown), self.unknown_score)])
        piece = np.concatenate([piece, np.full(len(unknown), -1, piece.dtype)])

        # Viterbi: all words take the step from their k-th byte together. ``best[e]`` is for the place
        # after byte e; a place that ends a word is also where the next begins, at score 0.
        order = np.argsort(offset[begin].astype(np.min_scalar_type(int(lengths.max()))), kind="stable")
        begin, end, piece, score = begin[order], end[order], piece[order], score[order]
        groups = np.searchsorted(offset[begin], np.arange(int(lengths.max(initial=0)) + 1))
        best, came, by = np.full(len(data), -np.inf), np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        for k in range(len(groups) - 1):
            part = slice(groups[k], groups[k + 1])
            here, last = begin[part], end[part] - 1
            total = score[part] + (best[here - 1] if k else 0.0)
            better = total > best[last]
            last = last[better]
            best[last], came[last], by[last] = total[better], here[better], piece[part][better]

        # Back from each word's end, marking the last byte of every piece on the way.
        on_path = np.zeros(len(data), bool)
        place, word_start = ends - 1, ends - lengths
        while len(place):
            on_path[place] = True
            going = came[place] > word_start
            place, word_start = came[place][going] - 1, word_start[going]
        last = np.flatnonzero(on_path)
        ids, sizes = by[last], np.ones(len(last), np.int64)
        sizes[ids < 0] = last[ids < 0] + 1 - came[last[ids < 0]]
        out = np.repeat(ids, sizes)
        spelled = np.flatnonzero(out < 0)
        before = np.cumsum(sizes) - sizes
        which = np.repeat(np.arange(len(last)), sizes)[spelled]
        out[spelled] = self.model.byte_ids[data[came[last[which]] + spelled - before[which]]]
        upto = np.append(0, np.cumsum(sizes))[np.searchsorted(last, ends)]
        return out, np.diff(upto, prepend=0)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids: pieces joined, markers as spaces, without the one put in front."""
        flat, starts = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        sizes = self.piece_sizes[flat]
        data = gather(self.piece_bytes, self.piece_starts[flat], sizes)
        offsets = np.append(0, np.cumsum(sizes))[starts]
        begins = offsets[:-1][np.diff(offsets) > 0]
        in_front = np.zeros(len(data) + 1, np.int64)
        in_front[begins[data[begins] == _SPACE]] = 1
        data, offsets = data[in_front[:-1] == 0], offsets - np.append(0, np.cumsum(in_front))[offsets]
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(data))


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(model: PieceModel) -> PieceEncoder:
    """The encoder of a model in this process; its words stay known from one task to the next."""
    if model.digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model.digest] = PieceEncoder(model)
    return _ENCODERS[model.digest]


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored``: whether the decoded text equals
    the document's (a null text counts as empty). The marker character itself decodes as a space.
    """
    @arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, found = _encoder(model), []
        for part in text_slices(texts):
            ids = encoder.encode(part)
            restored = pc.equal(encoder.decode(ids), pc.fill_null(part, "").cast(pa.large_string()))
            found.append(pa.StructArray.from_arrays([ids, restored], ["ids", "restored"]))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("restored", pa.bool_())]))

    encoded = docs.select("doc_id", encode("text").alias("found"))
    return encoded.select("doc_id", F.col("found.ids").alias("piece_ids"), F.size("found.ids").alias("n_pieces"), "found.restored")
