"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Words are compared in dense tiles. A tile holds two blocks of words as padded matrices of code points, aligned
at the first and at the last character; column by column, the lengths of all common prefixes and suffixes are
counted at once. Two different words differ by a single edit exactly if both lengths together reach the longer
word's length less one.

Then one of the two, prefix or suffix, covers half of the longer word. So a word needs to be held only against
words with the same first or last half: tiles are filled by the halves' hashes, and a half that very many words
share is cut into blocks of which every pair is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.sources.sinks import stage

#: Words in a block on average; a block of long words has fewer.
TILE_WORDS = 256
TILE_CHARACTERS = 1 << 14

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LATIN_LETTERS = "[A-Za-zÀ-ÿ]+"


def latin_words(text: Column) -> Column:
    """The maximal runs of Latin letters with capitals A to Z lowered, in order; none for a null text."""
    words = F.regexp_extract_all(text, F.lit(LATIN_LETTERS), F.lit(0))
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.translate(w, CAPITALS, CAPITALS.lower()))


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5,
                   times: int = 5) -> DataFrame:
    """Hang each word on the more common word that it is probably a variant of.

    ``words`` has one row per occurrence. Words of fewer than ``min_length`` characters or ``min_count``
    occurrences are left out, and so are nulls. A word's ``form`` is its most common near word (of equally
    common ones the first in code-point order) if that is at least ``times`` as common; else it has none.
    Returns ``word``, ``form``, ``root`` (the last word that forms lead to), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (occurrences of the form). Near is one edit apart.
    """
    spark = words.sparkSession
    counted = (words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    counted = stage(spark, counted, "words")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    form_n = -F.col("best.minus_n")
    is_form = form_n >= F.col("n") * times
    found = stage(spark, counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, form_n).alias("form_n")), "forms")
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms. A round doubles the steps taken, and a chain is as long as its words
    can grow more common, so a few rounds do."""
    spark = forms.sparkSession
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stage(spark, now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = now.where("moved").limit(1).count()
        now = now.select("word", "root")
        if not moved:
            return now


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word, other, other_n`` of the distinct words (``word``, ``n``) one edit apart, in both directions."""
    spark = words.sparkSession
    length, lane = F.length("word"), F.col("lane")
    # A lane is the longer word's length and the half in common: twice the length, and one more for the last half.
    lanes = F.array(*[(length + more) * 2 + side for more in (0, 1) for side in (0, 1)])
    half = F.floor(lane / 4).cast("int")
    entries = words.select("word", "n", F.explode(lanes).alias("lane"))
    entries = entries.withColumn("half", F.when(lane % 2 == 0, F.left("word", half)).otherwise(F.right("word", half)))
    n_entries, characters = entries.agg(F.count(F.lit(1)), F.sum(F.length("word"))).first()
    n_buckets = 1 + max(n_entries // TILE_WORDS, (characters or 0) // TILE_CHARACTERS)
    entries = stage(spark, entries.select(
        "word", "n", "lane", F.pmod(F.xxhash64("lane", "half"), F.lit(n_buckets)).alias("bucket")), "halves")

    parts = F.greatest(F.ceil(F.count(F.lit(1)) / (2 * TILE_WORDS)), F.ceil(F.sum(F.length("word")) / (2 * TILE_CHARACTERS)))
    sizes = entries.groupBy("bucket").agg(parts.alias("parts"))
    blocks = entries.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    blocks = stage(spark, blocks.groupBy("bucket", "parts", "part").agg(F.collect_list(F.struct("word", "n", "lane")).alias("b"))
                   .select("bucket", "parts", "part", *[F.col(f"b.{c}").alias(c) for c in ("word", "n", "lane")]), "blocks")
    columns = ["word", "n", "lane"]
    alone = blocks.select(*columns, *[F.lit(None).cast(blocks.schema[c].dataType).alias(f"other_{c}") for c in columns])
    cut = blocks.where("parts > 1")
    others = cut.select("bucket", F.col("part").alias("other_part"), *[F.col(c).alias(f"other_{c}") for c in columns])
    pairs = cut.join(others, "bucket").where("part < other_part").select(alone.columns)
    return alone.union(pairs).mapInArrow(_compare_tiles, "word string, other string, other_n long")


class _Block:
    """Words as matrices of code points, aligned at the first and at the last character."""

    def __init__(self, words: pa.ListScalar, n: pa.ListScalar, lanes: pa.ListScalar):
        self.words = words.values.to_numpy(zero_copy_only=False)
        self.n, self.lanes = n.values.to_numpy(), lanes.values.to_numpy()
        fixed = self.words.astype(str)
        self.first = fixed.view(np.uint32).reshape(len(fixed), -1)
        self.lengths = np.fromiter(map(len, self.words), np.int64, len(fixed))
        self.last = np.array([w[::-1] for w in self.words], fixed.dtype).view(np.uint32).reshape(len(fixed), -1)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``one`` has in common with each row of ``other``."""
    alike = np.ones((len(one), len(other)), bool)
    total = np.zeros(alike.shape, np.int32)
    for a, b in zip(one.T, other.T):
        alike &= a[:, None] == b
        if not alike.any():
            break
        total += alike
    return total


def _near_in_tile(one: _Block, other: _Block) -> tuple[np.ndarray, np.ndarray]:
    """The places of all near pairs that belong in this tile: a pair whose first halves agree is found by
    these alone, and each pair only in the lane of its longer word."""
    prefix, suffix = _common(one.first, other.first), _common(one.last, other.last)
    longer = np.maximum(one.lengths[:, None], other.lengths)
    lane = one.lanes[:, None]
    by_first_half = prefix >= longer // 2
    near = (lane == other.lanes) & (lane // 2 == longer) & (by_first_half == (lane % 2 == 0))
    return np.nonzero(near & (prefix + suffix >= longer - 1) & (prefix < longer))


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            one = _Block(*row[:3])
            other = _Block(*row[3:]) if row[3].is_valid else None
            i, j = _near_in_tile(one, other or one)
            found = [(one.words[i], (other or one).words[j], (other or one).n[j])]
            if other:
                found.append((other.words[j], one.words[i], one.n[i]))
            for word, near, n in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())], ["word", "other", "other_n"])
