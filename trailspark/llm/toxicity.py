"""Toxicity scores from the nearest labelled examples.

Texts are compared by their telling fragments: five-character pieces of words (with the word's edges) that
occur in toxic examples far more often than in others. An example is a TF-IDF vector of its fragments, and a
text's score is the share of toxic examples among those nearest by cosine, weighted by closeness and drawn
towards the overall share where there is little evidence.

The nearest examples are exact. They are found in an inverted index whose examples lie in blocks, with each
fragment's largest weight per block: blocks are opened from the most promising one on, until no other can
hold a nearer example. Examples with equal vectors are one entry with their number of votes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.sources.sinks import stage

FRAGMENT = 5
#: Vectors in a block of the index, and queries that are searched at once.
BLOCK = 64
QUERIES = 1024
_WORD = re.compile(r"[^\W\d_]+")


def fragments(word: str) -> set[str]:
    """The pieces of a word, whose edges are marked ``<`` and ``>``."""
    marked = f"<{word}>"
    return {marked[i:i + FRAGMENT] for i in range(max(1, len(marked) - FRAGMENT + 1))}


class FragmentCounter:
    """Finds telling fragments in whole texts."""

    def __init__(self, chosen: list[str]):
        import ahocorasick

        self.finder = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, bool, bool]]] = {}
        for i, piece in enumerate(chosen):
            places.setdefault(piece.strip("<>"), []).append((i, piece[0] == "<", piece[-1] == ">"))
        for bare, found in places.items():
            self.finder.add_word(bare, (len(bare), found))
        self.empty = not places
        if places:
            self.finder.make_automaton()

    def count(self, text: str | None) -> dict[int, int]:
        counts: Counter[int] = Counter()
        if not text or self.empty:
            return counts
        text = text.lower()
        for last, (size, found) in self.finder.iter(text):
            for i, at_start, at_end in found:
                before, after = last - size, last + 1
                if ((not at_start or before < 0 or not text[before].isalpha())
                        and (not at_end or after == len(text) or not text[after].isalpha())):
                    counts[i] += 1
        return counts


class BlockMaxIndex:
    """Unit vectors in an inverted index by blocks, with each term's largest weight in each block.

    Vectors with the same heaviest terms share a block, so that few blocks can hold a query's nearest ones.
    A block's postings are its terms and their weights in each of its vectors.
    """

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        self.n_terms = n_terms
        order = sorted((i for i, v in enumerate(vectors) if v),
                       key=lambda i: (sorted(vectors[i], key=lambda t: (-vectors[i][t], t)), i))
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start in range(0, len(order), BLOCK):
            members = order[start:start + BLOCK]
            terms = sorted(set().union(*(vectors[i] for i in members)))
            place = {t: at for at, t in enumerate(terms)}
            weights = np.zeros((len(terms), len(members)))
            for column, i in enumerate(members):
                for term, weight in vectors[i].items():
                    weights[place[term], column] = weight
            self.blocks.append((np.array(members), np.array(terms), weights))
        self.block_max = np.zeros((n_terms, len(self.blocks)))
        for number, (_, terms, weights) in enumerate(self.blocks):
            self.block_max[terms, number] = weights.max(axis=1)

    def nearest(self, queries: list[dict[int, float]], k: int) -> list[list[tuple[float, int]]]:
        """For each unit vector, the ``k`` vectors of largest positive cosine; the first of equal ones.

        Every query opens its most promising block first. Then each block is opened once, for all queries
        that could still find a nearer vector in it.
        """
        found: list[list[tuple[float, int]]] = []
        for start in range(0, len(queries), QUERIES):
            found += self._nearest(queries[start:start + QUERIES], k)
        return found

    def _nearest(self, queries: list[dict[int, float]], k: int) -> list[list[tuple[float, int]]]:
        if not self.blocks:
            return [[] for _ in queries]
        dense = np.zeros((len(queries), self.n_terms))
        for row, query in enumerate(queries):
            dense[row, list(query)] = list(query.values())
        bounds = dense @ self.block_max
        cosines, ids = np.zeros((len(queries), k)), np.full((len(queries), k), -1)

        def open_block(number: int, rows: np.ndarray) -> None:
            members, terms, weights = self.blocks[number]
            scores = np.round(dense[np.ix_(rows, terms)] @ weights, 9)
            better = scores.max(axis=1) >= cosines[rows, -1]
            rows, scores = rows[better], scores[better]
            all_scores = np.hstack([cosines[rows], scores])
            all_ids = np.hstack([ids[rows], np.broadcast_to(members, scores.shape)])
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            cosines[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

        first = bounds.argmax(axis=1)
        for number in np.unique(first):
            open_block(number, np.flatnonzero(first == number))
        for number in range(len(self.blocks)):
            rows = np.flatnonzero((bounds[:, number] > 0) & (bounds[:, number] >= cosines[:, -1] - 1e-8) & (first != number))
            if len(rows):
                open_block(number, rows)
        return [[(float(c), int(i)) for c, i in zip(*row) if c > 0] for row in zip(cosines, ids)]


@dataclass(frozen=True)
class ToxicityModel:
    """Telling fragments with their IDF, and the labelled examples: distinct vectors of fragment counts
    with an example's id, the votes for toxic, and all votes. The first entry may be the empty vector."""

    chosen: tuple[str, ...]
    idf: tuple[float, ...]
    entries: tuple[tuple[tuple[tuple[int, int], ...], int, float, float], ...]
    neighbours: int = 8
    sharpness: float = 4.0
    #: How many votes the overall share has.
    doubt: float = 0.2

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()} if norm else {}

    @cached_property
    def share(self) -> float:
        votes = sum(e[3] for e in self.entries)
        return sum(e[2] for e in self.entries) / votes if votes else 0.0

    @cached_property
    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex([self.vector(dict(e[0])) for e in self.entries], len(self.chosen))

    def scores(self, texts: list[dict[int, int]]) -> list[tuple[float, list[int]]]:
        """For the fragments of each text, its score and the ids of the examples that speak for it."""
        without = [(1.0, i) for i, e in enumerate(self.entries) if not e[0]]
        found = self.index.nearest([self.vector(counts) for counts in texts], self.neighbours)
        return [self._vote(near if counts else without) for counts, near in zip(texts, found)]

    def _vote(self, near: list[tuple[float, int]]) -> tuple[float, list[int]]:
        toxic, votes = self.doubt * self.share, self.doubt
        for cosine, i in near:
            weight = cosine ** self.sharpness
            toxic += weight * self.entries[i][2]
            votes += weight * self.entries[i][3]
        return min(1.0, toxic / votes) if votes else 0.0, [self.entries[i][1] for _, i in near]


def learn_toxicity(examples: DataFrame, *, per_class: int = 4000, least_share: float = 0.5) -> ToxicityModel:
    """A model from labelled texts (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Learns from at most ``per_class`` examples of each label, chosen by a hash of their ids; votes are
    weighted so that both labels count as often as they occur. A fragment is telling if the share of toxic
    votes among the examples that have it is surely (three standard errors) above ``least_share``. Rows
    without an id, a text or a label are left out.
    """
    spark = examples.sparkSession
    labelled = examples.where("doc_id is not null and text is not null and toxic in (0, 1)")
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    ids = [labelled.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
           for label in (0, 1)]
    # At most twice per_class ids are broadcast.
    sample = stage(spark, labelled.select("doc_id", "text", "toxic").join(
        F.broadcast(ids[0].union(ids[1]).distinct()), "doc_id", "left_semi"), "toxicity-examples")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    votes = {label: totals[label] / n for label, n in sizes.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=200_000)(fragments)
        having: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                having[int(toxic)].update(set().union(*map(known, set(_WORD.findall(text.lower())))))
        if pieces := list(having[0].keys() | having[1].keys()):
            yield pd.DataFrame({"piece": pieces, "toxic": [having[1][p] for p in pieces], "clean": [having[0][p] for p in pieces]})

    counted = sample.mapInPandas(count, "piece string, toxic long, clean long").groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = F.col("toxic") * votes.get(1, 1.0), F.col("clean") * votes.get(0, 1.0)
    share = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    surely = (share + 4.5 / n - 3 * F.sqrt((share * (1 - share) + 2.25 / n) / n)) / (1 + 9 / n)
    telling = counted.where(surely > least_share).orderBy("piece").collect()
    chosen = tuple(r.piece for r in telling)
    total = sum(sizes.values())
    idf = tuple(math.log((1 + total) / (1 + r.toxic + r.clean)) + 1 for r in telling)

    finder = _fragment_counts(F.col("text"), chosen)
    entries: dict[tuple, list] = {}
    for row in sample.select("doc_id", "toxic", finder.alias("found")).orderBy("doc_id").toLocalIterator():
        entry = entries.setdefault(tuple(zip(row.found.piece, row.found.n)), [row.doc_id, 0.0, 0.0])
        entry[1] += votes[row.toxic] * row.toxic
        entry[2] += votes[row.toxic]
    return ToxicityModel(chosen, idf, tuple((vector, *entry) for vector, entry in sorted(entries.items())))


@lru_cache(maxsize=2)
def _counter(chosen: tuple[str, ...]) -> FragmentCounter:
    return FragmentCounter(list(chosen))


def _fragment_counts(text: Column, chosen: tuple[str, ...]) -> Column:
    @pandas_udf("piece array<int>, n array<int>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [sorted(_counter(chosen).count(t).items()) for t in texts]
        return pd.DataFrame({"piece": [[p for p, _ in f] for f in found], "n": [[n for _, n in f] for f in found]})

    return find(text)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A struct of each text's ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    Null and empty texts, and all others without a telling fragment, are like the examples without one.
    """

    @pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(model.chosen)
        keys = [tuple(sorted(counter.count(text).items())) for text in texts]
        distinct = list(dict.fromkeys(keys))
        known = dict(zip(distinct, model.scores([dict(key) for key in distinct])))
        out = [known[key] for key in keys]
        return pd.DataFrame(out, columns=["score", "evidence"])

    return score(text)
