"""Benchmark decontamination: verbatim matches of test items in training text, by suffix arrays.

Each shard of training documents gets a suffix array over its words, in which every suffix of every test
item is looked up by binary search. Matches that go on with the item's next word are joined, which gives
the longest verbatim matches and where they lie. Only suffixes whose first two words begin some test
suffix are sorted into the array; no other can match.

Words are runs of ASCII digits, letters and characters beyond ASCII; capitals A-Z count as small letters.
A match has at least ``window`` words, or all words of an item that has fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.llm.word_hashes import ALPHANUMERIC, hash_words
from trailspark.sources.sinks import stage

SHARD_CHARS = 1_000_000
MATCH_TYPE = "array<struct<item_id: string, item_start: int, doc_start: int, n_words: int>>"


class ItemSuffixes:
    """The suffixes of a block of test items, as ranks of their words."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        self.window = window
        self.item_ids = np.array(item_ids, object)
        hashes, counts = hash_words(texts, ALPHANUMERIC)
        self.words = np.unique(hashes)
        ranks = np.concatenate([np.searchsorted(self.words, hashes) + 1, np.zeros(window, np.int64)])
        n_suffixes = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        self.item = np.repeat(np.arange(len(counts)), n_suffixes)
        self.start = np.arange(len(self.item)) - np.repeat(np.cumsum(n_suffixes) - n_suffixes, n_suffixes)
        self.length = np.minimum(counts, window)[self.item]
        words = ranks[((np.cumsum(counts) - counts)[self.item] + self.start)[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.length[:, None]
        self.lowest = _keys(np.where(beyond, 0, words))
        self.highest = _keys(np.where(beyond, 0xFFFFFFFF, words))
        self.lone = np.unique(words[self.length == 1, 0])
        self.pairs = np.unique(self._pair(words[self.length > 1, 0], words[self.length > 1, 1])) if window > 1 else []

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.words) + 2) + second

    def find(self, texts: list[str | None]) -> tuple[np.ndarray, pd.DataFrame]:
        """Each text's number of words, and the longest matches: text, item_id, item_start, doc_start, n_words."""
        hashes, counts = hash_words(texts, ALPHANUMERIC)
        # Ranks of the words; 0 stands between texts and matches nothing.
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(hashes)) + text
        ranks = np.zeros(len(hashes) + len(texts) + self.window + 1, np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            ranks[place] = np.where(self.words[at] == hashes, at + 1, len(self.words) + 1)
        known = place[(ranks[place] > 0) & (ranks[place] <= len(self.words))]
        begins = np.isin(ranks[known], self.lone)
        followed = np.flatnonzero((ranks[known + 1] > 0) & (ranks[known + 1] <= len(self.words)))
        begins[followed] |= np.isin(self._pair(ranks[known[followed]], ranks[known[followed] + 1]), self.pairs)
        suffixes = known[begins]

        keys = _keys(ranks[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = suffixes[order], keys[order]
        low = np.searchsorted(keys, self.lowest, "left")
        sizes = np.maximum(np.searchsorted(keys, self.highest, "right") - low, 0)
        which = np.repeat(np.arange(len(sizes)), sizes)
        found = suffix_array[np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(which))]
        return counts, self._longest(which, found, (np.cumsum(counts) - counts) + np.arange(len(texts)))

    def _longest(self, which: np.ndarray, found: np.ndarray, text_starts: np.ndarray) -> pd.DataFrame:
        """Join matches of an item's consecutive suffixes at consecutive places."""
        item, start = self.item[which], self.start[which]
        order = np.lexsort((start, found - start, item))
        item, start, found, length = item[order], start[order], found[order], self.length[which][order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (np.diff(start) != 1) | (np.diff(found) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item))[:len(first)] - 1
        text = np.searchsorted(text_starts, found[first], "right") - 1
        return pd.DataFrame({
            "text": text, "item_id": self.item_ids[item[first]], "item_start": start[first],
            "doc_start": found[first] - text_starts[text], "n_words": length[first] + last - first})


def _keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of ranks as byte strings that sort in the same order."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * ranks.shape[1]}").ravel()


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[tuple[list[str], list[str]]]:
    """The items in blocks of about ``block_chars`` characters, one block at a time on the driver."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string").alias("id"), "text").where(
            "id is not null and text is not null").toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _matches(text: Column, suffixes: ItemSuffixes) -> Column:
    @pandas_udf("n_words int, item_id array<string>, item_start array<int>, doc_start array<int>, length array<int>")
    def find(texts: pd.Series) -> pd.DataFrame:
        shard = texts.str.len().fillna(0).cumsum() // SHARD_CHARS
        parts = []
        for _, part in texts.groupby(shard.to_numpy()):
            counts, matches = suffixes.find(part.tolist())
            columns = ["item_id", "item_start", "doc_start", "n_words"]
            lists = {c: [[] for _ in range(len(part))] for c in columns}
            for k, rows in matches.groupby("text"):
                for c in columns:
                    lists[c][k] = rows[c].tolist()
            parts.append(pd.DataFrame({"n_words": counts, **{c if c != "n_words" else "length": v for c, v in lists.items()}}))
        return pd.concat(parts) if parts else pd.DataFrame(
            {c: [] for c in ("n_words", "item_id", "item_start", "doc_start", "length")})

    return find(text)


def find_benchmark_matches(docs: DataFrame, items: DataFrame, *, window: int = 10,
                           block_chars: int = 32_000_000) -> DataFrame:
    """Every document with its ``n_words`` and ``matches``: the longest verbatim matches of test items.

    Documents without text have no words; items without an id or without words match nothing. Columns of
    ``docs`` of these two names are replaced. Items go to the tasks in blocks of ``block_chars``
    characters; if there are more than one, the documents are staged between the blocks.
    """
    found = docs.withColumns({"n_words": F.lit(0), "matches": F.array().cast(MATCH_TYPE)})
    for k, (ids, texts) in enumerate(_item_blocks(items, block_chars)):
        found = stage(docs.sparkSession, found, "matches") if k else found
        found = found.withColumn("_found", _matches(F.col("text"), ItemSuffixes(ids, texts, window)))
        new = F.transform(F.arrays_zip("_found.item_id", "_found.item_start", "_found.doc_start", "_found.length"),
                          lambda m: F.struct(m["item_id"].alias("item_id"), m["item_start"].alias("item_start"),
                                             m["doc_start"].alias("doc_start"), m["length"].alias("n_words")))
        found = found.withColumns({"n_words": F.col("_found.n_words"), "matches": F.concat("matches", new)}).drop("_found")
    return found


def matched_words(matches: Column) -> Column:
    """How many words of a document lie in its matches, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("start"), (m["doc_start"] + m["n_words"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("words"),
        F.greatest(a["upto"], s["end"]).alias("upto")), lambda a: a["words"])


def remove_contaminated(docs: DataFrame, items: DataFrame, *, window: int = 10) -> DataFrame:
    """The documents without a match of ``window`` words or more, with their columns as they were.

    Whole items that are shorter don't count: their few words occur in unrelated text, too.
    """
    found = find_benchmark_matches(docs.withColumn("_row", F.struct("*")), items, window=window)
    return found.where(~F.exists("matches", lambda m: m["n_words"] >= window)).select("_row.*")
