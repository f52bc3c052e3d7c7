"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

The join is a sparse product of the document by n-gram incidence matrix with itself, computed in blocks of
documents. Bounds that follow from the set sizes keep most pairs out of it and lose none:

* in any fixed order of all n-grams, alike sets have a common one among their first few, so only these
  entries of a row decide what it is compared with. N-grams of rare words come first in the order, and those
  of passages that many documents share come last;
* alike sets have similar sizes, so a column is cut into classes of similar rows;
* alike sets differ in few n-grams. Dealt into more parts than these, they have at least one part in common as a
  whole. Texts that only share a phrase or a passage rarely do, so they are not compared.

Rows with a column in common lie in one block where possible. A task gets the whole texts of one or two
blocks, multiplies them, and returns only links that connect what it has found alike: never all pairs.
Documents with equal sets are one row of the matrix.

Links are wanted for connected groups. So each block is first multiplied with itself and the head of its
column, which joins the blocks of a large group. Then only columns whose rows are not connected yet count: the
rows outside a column's largest group visit the blocks of the others, and the large group itself stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.llm.components import connected_components
from trailspark.llm.word_hashes import NOT_SPACE, hash_words, mix
from trailspark.sources.sinks import stage

#: Words listed as common make up at least this share of some piece of text.
COMMON_SHARE = 1 / (1 << 19)
MAX_COMMON_WORDS = 1 << 18
#: N-grams listed as common occur at least so often in some batch of texts.
COMMON_NGRAM_COUNT = 3
MAX_COMMON_NGRAMS = 1 << 18
#: An n-gram's place in the order is its rarest word's level, or for a common one this and its own.
NGRAM_LEVEL = 32
CHUNK_DOCS = 256
#: A block has about so many n-grams, and each row counts for some more, so that it has at most 512 rows.
BLOCK_NGRAMS = 1 << 16
ROW_NGRAMS = 1 << 7
#: Columns of a block that are multiplied at once.
CHUNK_COLUMNS = 1 << 12


class NgramSets:
    """Sets of ``n``-word shingles as sorted arrays: the highest bits say how common a shingle or its rarest
    word is, the rest is a hash. ``common`` has the hashes of common words and n-grams (``kind`` 0 and 1) and the
    logarithms of their counts."""

    def __init__(self, n: int, percent: int, common: pd.DataFrame):
        self.n, self.percent = n, percent
        self.words, self.levels = self._listed(common[common["kind"] == 0])
        self.ngrams, self.ngram_levels = self._listed(common[common["kind"] == 1])
        # Most n-grams aren't listed, and a look at some bits of their hash tells.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.ngrams >> np.uint64(34)] = True

    @staticmethod
    def _listed(common: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = common["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(found)
        return found[order], common["level"].to_numpy(np.uint64)[order]

    def of(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """The set of each text. One with fewer than ``n`` words has them all as its only shingle."""
        for i in range(0, len(texts), CHUNK_DOCS):
            yield from self._of_chunk(texts.iloc[i:i + CHUNK_DOCS].tolist())

    def _of_chunk(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        hashes, counts = hash_words(texts, NOT_SPACE)
        levels = np.zeros(len(hashes), np.uint64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            levels = np.where(self.words[at] == hashes, self.levels[at], np.uint64(0))
        windows = self._windows(hashes, levels, self.n)
        hashed = windows & np.uint64((1 << 56) - 1)
        maybe = np.flatnonzero(self.maybe[hashed >> np.uint64(34)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.ngrams, hashed[maybe]), len(self.ngrams) - 1)
            listed = self.ngrams[at] == hashed[maybe]
            maybe, at = maybe[listed], at[listed]
            windows[maybe] = hashed[maybe] | (np.uint64(NGRAM_LEVEL) + self.ngram_levels[at]) << np.uint64(56)
        end = 0
        for count in counts.tolist():
            start, end = end, end + count
            if count >= self.n:
                yield np.unique(windows[start:end - self.n + 1])
            else:
                yield self._windows(hashes[start:end], levels[start:end], count)

    @staticmethod
    def _windows(hashes: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
        """The shingle that begins at each word and has ``size`` words."""
        n = max(len(hashes) - size + 1, 0) if size else 0
        value, level = np.full(n, size, np.uint64), np.full(n, 63, np.uint64)
        for k in range(size):
            value = mix(value * np.uint64(0x100000001B3) + hashes[k:k + n])
            level = np.minimum(level, levels[k:k + n])
        return np.minimum(level, np.uint64(NGRAM_LEVEL - 1)) << np.uint64(56) | value >> np.uint64(8)

    @classmethod
    def hashes(cls, words: np.ndarray, n: int) -> np.ndarray:
        """The shingles of a stretch of words, as far as they don't depend on what is common."""
        return cls._windows(words, np.zeros(len(words), np.uint64), n)

    def first(self, ngrams: np.ndarray) -> np.ndarray:
        """The n-grams of which an alike set has at least one among its own first ones."""
        return ngrams[:len(ngrams) - -(-self.percent * len(ngrams) // 100) + 1] if len(ngrams) else ngrams

    def parts(self, ngrams: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a set, of which an alike set has at least one, too.

        The number of parts goes by the class of sizes, and sets of neighbouring classes meet in the upper one. Where
        so many parts are empty that alike sets might have only these in common, the first n-grams are added.
        """
        if self.percent == 100 or not len(ngrams):
            return ngrams[:0]
        size, ratio = len(ngrams), 100 / self.percent
        hashes = np.sort(mix(ngrams))
        own = int(math.log(size) / math.log(ratio) + 1e-9)
        found, sparse = [], False
        for size_class in (own, own + 1):
            differ = int(2 * ratio ** (size_class + 1) * (100 - self.percent) / (100 + self.percent) + 1e-6)
            n_parts = differ + differ // 12 + 2 if differ else 1
            part = (hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(n_parts)))
            place = mix(part[starts] + (np.uint64(size_class + 1) << np.uint64(32)))
            found.append(mix(np.add.reduceat(hashes, starts) ^ place))
            sparse |= len(starts) <= min(differ, size * (100 - self.percent) // self.percent)
        return np.concatenate([*found, self.first(ngrams)] if sparse else found)


def _common(docs: DataFrame, n: int) -> pd.DataFrame:
    """Hashes of the most common words and n-grams, with the base-2 logarithms of their counts.

    Any list gives right results; this one keeps frequent phrases and passages out of the product. Each batch of
    text reports what occurs often in it, and both lists are bounded.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([hash_words(batch["text"].iloc[i:i + CHUNK_DOCS].tolist(), NOT_SPACE)[0]
                                    for i in range(0, len(batch), CHUNK_DOCS)])
            for kind, hashes in enumerate((found, NgramSets.hashes(found, n))):
                values, counts = np.unique(hashes, return_counts=True)
                often = counts >= max(COMMON_NGRAM_COUNT, 0 if kind else COMMON_SHARE * counts.sum())
                yield pd.DataFrame({"kind": kind, "hash": values[often].view(np.int64), "n": counts[often]})

    counts = stage(docs.sparkSession, docs.select("text").mapInPandas(count, "kind int, hash long, n long").groupBy("kind", "hash").agg(
        F.sum("n").alias("n")), "common-words")
    common = [counts.where(F.col("kind") == kind).orderBy(F.desc("n"), "hash").limit(most)
              for kind, most in enumerate((MAX_COMMON_WORDS, MAX_COMMON_NGRAMS))]
    level = F.least(F.floor(F.log2("n")), F.lit(NGRAM_LEVEL - 2)).cast("long").alias("level")
    return common[0].union(common[1]).select("kind", "hash", level).toPandas()


def _set_id(ngrams: np.ndarray) -> str:
    return f"{len(ngrams):x}-{ngrams.sum(dtype=np.uint64):016x}{mix(ngrams).sum(dtype=np.uint64):016x}"


def _describe(text: Column, sets: NgramSets) -> Column:
    @pandas_udf("n_ngrams long, set_id string, first array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(x), _set_id(x), sets.first(x).view(np.int64)) for x in sets.of(texts)]
        return pd.DataFrame(rows, columns=["n_ngrams", "set_id", "first"])

    return describe(text)


def _parts(text: Column, sets: NgramSets) -> Column:
    @pandas_udf("array<long>")
    def parts(texts: pd.Series) -> pd.Series:
        return pd.Series([sets.parts(x).view(np.int64) for x in sets.of(texts)], dtype=object)

    return parts(text)


def alike_rows(ngrams: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a block, the number of the first one that links lead to."""
    n_rows, sizes = len(ngrams), np.array([len(x) for x in ngrams])
    _, column, count = np.unique(np.concatenate(ngrams), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n_rows), sizes), count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((n_rows, n_rows), np.float32)
    for start in range(0, int(shared.sum()), CHUNK_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + CHUNK_COLUMNS]))
        incidence = np.zeros((n_rows, column[part][-1] + 1 - start), np.float32)
        incidence[row[part], column[part] - start] = 1
        overlap += incidence @ incidence.T
    alike = (100 + percent) * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(alike, True)
    first = np.arange(n_rows)
    while True:
        nearer = np.where(alike, first, n_rows).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def _links(rows: DataFrame, products: DataFrame, sets: NgramSets) -> DataFrame:
    """Multiply the rows (``node``, ``n``, ``text``) that each of ``products`` (``product``, ``node``) takes,
    and return links ``a, b`` that connect the alike ones.

    Texts are sent to the products, and become sets there: packed, they take far less room than hashes.
    """
    spark = rows.sparkSession
    products = stage(spark, products, "products")
    n_ngrams = products.join(rows.select("node", "n"), "node").agg(F.sum("n")).first()[0] or 0

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["product", "node"])
        nodes, ngrams = rows["node"].to_numpy(), list(sets.of(rows["text"]))
        starts = np.flatnonzero(np.diff(rows["product"].to_numpy(), prepend=rows["product"].iloc[0] - 1))
        first = np.concatenate([
            a + alike_rows(ngrams[a:b], sets.percent) for a, b in zip(starts, [*starts[1:], len(rows)])])
        links = pd.DataFrame({"a": nodes[first], "b": nodes})
        return links[links["a"] != links["b"]]

    # Most products are small; several are sent to Python together.
    batch = F.pmod("product", F.lit(1 + n_ngrams // (4 * BLOCK_NGRAMS)))
    taken = products.join(rows.select("node", "text"), "node")
    return stage(spark, taken.groupBy(batch).applyInPandas(multiply, "a long, b long"), "near-links")


def _shared(entries: DataFrame) -> DataFrame:
    """The entries whose column has another row, too."""
    columns = entries.groupBy("column").agg(F.min("node").alias("one"), F.max("node").alias("two")).where("one <> two")
    return entries.join(columns.select("column"), "column")


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's ``doc_id``, ``text_key`` and ``n_ngrams``, and the one ``kept`` (``doc_id``, ``text_key``) of
    its group, null where no document of the group has an id or words."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = NgramSets(n, percent, _common(docs, n))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    described = docs.select("doc_id", "text_key", _describe(F.col("text"), sets).alias("d")).select("doc_id", "text_key", "d.*")
    described = stage(spark, described.withColumn("node", F.xxhash64("set_id")), "ngram-sets")

    nodes = described.where("n_ngrams > 0").groupBy("node").agg(
        F.max("doc_id").alias("doc_id"), F.first("first").alias("first"), F.first("n_ngrams").alias("n"))
    nodes = nodes.where("doc_id is not null")
    entries = _shared(nodes.select("node", "n", F.explode("first").alias("column")))
    # Alike sets are in the same class of sizes or in neighbouring ones, so each is put into its own and the next.
    size_class = F.floor(F.log("n") / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("n")
    entries = entries.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    alike = stage(spark, _shared(entries.select("node", F.xxhash64("column", "class").alias("column"))).select("node").distinct(), "candidates")

    # The text of each of these rows, from one of the documents that have its set.
    source = described.where("doc_id is not null").join(alike, "node").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("n_ngrams").alias("n")).select("node", "n", "of.*")
    texts = docs.groupBy("doc_id", "text_key").agg(F.first("text").alias("text"))
    rows = stage(spark, texts.join(source, ["doc_id", "text_key"]).select("node", "n", "text"), "row-texts")
    parts = stage(spark, rows.select("node", "n", _parts(F.col("text"), sets).alias("parts")), "set-parts")
    entries = stage(spark, _shared(parts.select("node", "n", F.explode("parts").alias("column"))), "incidence")

    # Rows that columns connect are dealt into blocks together, if they fit into one or most of them share a column.
    # Otherwise, a row's block is a part of its largest column.
    weights = entries.groupBy("column").agg(F.sum(F.col("n") + ROW_NGRAMS).alias("weight"), F.min("node").alias("head"))
    families = connected_components(entries.join(weights, "column").select(F.col("node").alias("a"), F.col("head").alias("b")))
    homes = entries.join(weights, "column").groupBy("node").agg(
        F.max(F.struct("weight", "column", "head")).alias("home"), F.first("n").alias("n")).join(families, "node")
    homes = stage(spark, homes, "homes")
    sizes = homes.groupBy("component").agg(F.sum(F.col("n") + ROW_NGRAMS).alias("weight"), F.max("home.weight").alias("most"))
    whole, close = F.col("weight") <= BLOCK_NGRAMS, F.col("weight") <= F.greatest(F.lit(BLOCK_NGRAMS), 2 * F.col("most"))
    home = F.when(close, F.struct("weight", F.col("component").alias("column"), F.col("component").alias("head"))).otherwise(F.col("home"))
    dealt = homes.join(sizes, "component").select("node", whole.alias("whole"), home.alias("home"))
    part = F.pmod(F.hash("node"), F.ceil(F.col("home.weight") / BLOCK_NGRAMS))
    blocks = stage(spark, dealt.select("node", "whole", F.xxhash64("home.column", part).alias("block"), "home.head"), "blocks")

    own = blocks.select(F.col("block").alias("product"), "node").union(blocks.select("block", "head")).distinct()
    links = _links(rows, own, sets)
    groups = connected_components(links)

    grouped = entries.join(blocks.where("not whole").select("node", "block"), "node").join(groups, "node", "left").select(
        "column", "node", "block", F.coalesce("component", "node").alias("group"))
    grouped = stage(spark, grouped, "grouped-incidence")
    sizes = grouped.groupBy("column", "group").agg(F.count(F.lit(1)).alias("rows"))
    apart = sizes.groupBy("column").agg(F.max_by("group", F.struct("rows", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    grouped = stage(spark, grouped.join(apart.where("groups > 1"), "column"), "open-incidence")
    hosts = grouped.groupBy("column", F.col("block").alias("host")).agg(F.min("group").alias("one"), F.max("group").alias("two"))
    # Of a row's columns that lead to the same blocks, one is enough.
    ways = hosts.groupBy("column").agg(F.count(F.lit(1)).alias("hosts"), F.sum(F.xxhash64("host", "one", "two").cast("decimal(38,0)")).alias("way"))
    visitors = grouped.where("group <> largest").join(ways, "column").groupBy("node", "block", "group", "hosts", "way").agg(
        F.min("column").alias("column"))
    visits = visitors.join(hosts, "column").where("block <> host and (one <> group or two <> group)")
    visits = stage(spark, visits.select("host", "node").distinct(), "visits")
    # A host with many visitors gets them in parts.
    parts = visits.groupBy("host").agg(F.ceil(F.count(F.lit(1)) * ROW_NGRAMS / BLOCK_NGRAMS).alias("parts"))
    visiting = visits.join(parts, "host").select("host", F.pmod(F.hash("node"), F.col("parts")).alias("part"), "node")
    staying = grouped.select(F.col("block").alias("host"), "node").distinct().join(parts, "host").select(
        "host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "node")
    product = F.xxhash64("host", "part").alias("product")
    more = _links(rows, visiting.union(staying).select(product, "node").distinct(), sets)
    groups = connected_components(links.union(more))

    placed = described.join(groups, "node", "left").withColumn(
        "group", F.when(F.col("n_ngrams") > 0, F.coalesce("component", "node")))
    least = placed.where("group is not null and doc_id is not null").groupBy("group").agg(
        F.min(F.struct("doc_id", "text_key")).alias("kept"))
    return placed.join(least, "group", "left").select("doc_id", "text_key", "n_ngrams", "kept")


def link_near_duplicates(docs: DataFrame, *, n: int = 3, percent: int = 90) -> DataFrame:
    """Each document with the size of its n-gram set and its group of near-duplicates.

    Words are separated by ASCII white space, and capitals A-Z count as small letters. Two documents are
    linked if at least ``percent`` of the n-grams of both are common to both. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to. Documents without
    words are linked with nothing. Rows that share a ``doc_id`` are documents of their own.
    """
    return _grouped(docs, n, percent).select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), F.coalesce("kept.doc_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates, and of each group the one with the smallest ``doc_id``.

    Rows that repeat both id and text are one document; different texts with one id are judged on their own.
    Documents without an id stay.
    """
    groups = _grouped(docs, n, percent)
    later = groups.where("doc_id <> kept.doc_id or text_key <> kept.text_key").select(
        "doc_id", F.col("text_key").alias("_text_key")).distinct()
    return docs.withColumn("_text_key", F.xxhash64("text")).join(later, ["doc_id", "_text_key"], "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
