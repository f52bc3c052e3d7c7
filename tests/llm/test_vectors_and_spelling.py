"""Whitening, nearest vectors and spelling variants against direct computations.

All vectors and words are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailspark.llm import one_bit_neighbors, spelling_variants, whitening
from trailspark.llm.eigenvectors import leading_eigenvectors

VECTORS = "id long, vector array<double>, n string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector that is repeated often, and a mean far from zero."""
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((6, 20))[rng.integers(0, 6, 900)] * 3 + rng.standard_normal((900, 20))
    rows[100:400] = rows[7]
    return rows


@pytest.mark.parametrize("dimension, rows, wanted", [(30, 400, 5), (200, 400, 6), (12, 5, 8), (3, 50, 16), (1, 9, 1)])
def test_leading_eigenvectors(dimension, rows, wanted):
    values = np.random.default_rng(dimension).standard_normal((rows, dimension)) * 5
    matrix = values.T @ values / rows
    found, directions = leading_eigenvectors(lambda v: matrix @ v, dimension, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * expected[0])
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12 * expected[0]
    assert np.allclose(directions.T @ directions, np.eye(len(found)), atol=1e-12)


def test_whitened_components_match_the_full_covariance(spark, vectors):
    whole = np.floor(vectors * 64).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(whole)] + [(-1, None, None)]
    found = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<long>, label string"), n_components=6).toPandas()
    assert list(found) == ["id", "label", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == 6 * len(whole) and set(found.label) == {"kept"}

    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:6], directions[:, ::-1][:, :6]
    expected = (whole - sums / n) @ directions / np.sqrt(variances)
    values = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    signs = np.sign((values * expected).sum(axis=0))
    assert np.abs(values - expected * signs).max() < 1e-8
    first = found[found.component == 1].sort_values("id")
    assert first.deviation.tolist() == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component").explained.first(), variances / centred.var(axis=0).sum())
    assert set(found.n) == {n} and 0 <= found.identity_error.max() < 1e-10


def test_whitening_of_odd_tables(spark):
    schema = "id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], schema)
    assert [r.component for r in whitening.whiten(line).collect()] == [1] * 5
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(spark.createDataFrame([(1, [1]), (2, [1, 2])], schema))
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), ([float("inf")],), ([],), (None,), ([0.5],)], "v array<double>")
    assert [r[0] for r in odd.select(whitening.is_complete_vector(F.col("v"))).collect()] == [False] * 5 + [True]


def test_nearest_vectors_match_all_distances(spark, vectors, monkeypatch):
    monkeypatch.setattr(one_bit_neighbors, "QUERY_FILE_ROWS", 30)
    odd = [(5000, None, ""), (5001, [0.0] * 20, ""), (5002, [None] * 20, ""), (5003, [float("nan")] * 20, ""), (None, [1.0] * 20, "")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd + rows[:2], VECTORS)
    queries = table.where("id % 9 = 0 or id >= 5000 or id = 7")
    found = one_bit_neighbors.nearest_vectors(table, queries).toPandas()
    asked = [i for i in range(len(vectors)) if i % 9 == 0 or i == 7]
    assert sorted(set(found.query_id)) == asked and len(found) == 10 * len(asked)
    right = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        nearest = np.lexsort((np.arange(len(vectors)), distances))[:10]
        assert group["rank"].tolist() == list(range(1, 11))
        assert np.allclose(group.distance, distances[group.id], rtol=1e-14, atol=0)
        right += len(set(nearest) & set(group.id))
        if query == 7:
            assert group.id.tolist() == list(range(100, 110))
    assert right >= 0.98 * len(found)


def test_nearest_vectors_of_small_tables(spark):
    assert one_bit_neighbors.nearest_vectors(*[spark.createDataFrame([], VECTORS)] * 2).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 0.0], ""), (3, [0.0, 2.0], "")], VECTORS)
    found = one_bit_neighbors.nearest_vectors(few, few.where("id < 3")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 0.0), (1, 2, 3, 5 ** 0.5), (2, 1, 1, 0.0), (2, 2, 3, 5 ** 0.5)]
    assert one_bit_neighbors.nearest_vectors(few, few.where("id > 3")).count() == 0


def _one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile_words", [8, spelling_variants.TILE_WORDS])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile_words)
    rng = random.Random(4)
    words = Counter({"".join(rng.choice("abé") for _ in range(rng.choice((3, 5, 6, 7, 8, 40)))): rng.randrange(1, 60) for _ in range(400)})
    words.update({"chainedword": 2000, "chainedwor": 300, "chainewor": 50, "haiewor": 9, "haineewor": 5, "x" * 3000: 7, "x" * 2999: 40})
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spelling_variants.group_variants(spark.createDataFrame(rows, "word string"), min_length=5).collect()}

    counts = {w: n for w, n in words.items() if n >= 5 and len(w) >= 5}
    near = {w: [o for o in counts if _one_edit_apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert root("chainewor") == "chainedword" and sum(map(bool, form.values())) > 10


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Ab-cÉd 1x\n",), (None,), ("",), ("12",)], "text string")
    assert [r[0] for r in texts.select(spelling_variants.latin_words(F.col("text"))).collect()] == [["ab", "cÉd", "x"], [], [], []]
    assert spelling_variants.group_variants(texts.where("false").withColumnRenamed("text", "word")).count() == 0
