"""Corpus operators against brute-force versions, round trips and odd rows.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from trailspark.llm import (
    chat_format, chat_template, components, decontaminate, fingerprints, language_id, license_scan, line_dedup,
    ngram_join, token_files, toxicity, unigram_pieces,
)

DOCS = "doc_id long, text string, lang string, n_words string"
ODD = [None, "", " ", "\n\n", "one", "x" * 3000, "a  b\tc\n d", "é　日本 \U0001F600"]


def _text(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Unrelated texts, exact and near copies, odd texts, a repeated row, and a column that operators add too."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randrange(5, 90)) for _ in range(60)]
    near = texts[3].split() + texts[4].split()
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in range(0, len(near), 5)] + [texts[7]] * 4
    rows = [(i, t, "xx", "kept") for i, t in enumerate(texts + ODD)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[9], None, None)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pieces():
    return unigram_pieces.PieceModel.parse(_file("piece_bpe_32k.model"))


def test_piece_search_finds_the_best_segmentation(pieces):
    encoder = unigram_pieces.PieceEncoder(pieces)
    ids = {p: i for i, p in enumerate(pieces.pieces) if p and i not in pieces.byte_ids}

    def best_score(text):
        text = "▁" + text.replace(" ", "▁")
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(end):
                piece = ids.get(text[start:end].encode())
                if piece is not None:
                    best[end] = max(best[end], best[start] + pieces.scores[piece])
        return best[-1]

    for text in ("the thing and another", "Lower  case,  then some", " an unbelievable antidote"):
        found = encoder.encode(pa.array([text]))[0].values
        assert sum(pieces.scores[found]) == best_score(text)


def test_pieces_decode_to_the_text(docs, empty, pieces):
    found = unigram_pieces.encode_and_verify(docs, pieces)
    assert found.where("not restored").count() == 0 and found.count() == docs.count()
    assert unigram_pieces.encode_and_verify(empty, pieces).count() == 0


def test_token_files_of_no_documents(empty, scratch):
    shards = token_files.write_token_files(empty, scratch + "/none", _file("byte_bpe_50k.json").decode())
    assert token_files.describe_token_files(shards, scratch + "/none").count() == 0


def test_token_files_hold_what_the_library_encodes(docs, scratch):
    from tokenizers import Tokenizer

    special = ["a  <|endoftext|>", "<|endoftext|> b c<|endoftext|>  d", "a \u3000b \u00a0 c", "\n x\t y \r\n", "é é  ê \u2003 z"]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(900 + i, t) for i, t in enumerate(special)], "doc_id long, text string"))
    source = _file("byte_bpe_50k.json").decode()
    shards = token_files.write_token_files(docs, scratch + "/tokens", source)
    found = sorted(map(tuple, token_files.describe_token_files(shards, scratch + "/tokens").collect()), key=lambda r: r[1])
    tokenizer, at, expected = Tokenizer.from_str(source), 0, []
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()))
    for doc, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert found == expected


@pytest.mark.parametrize("block_ngrams", [300, ngram_join.BLOCK_NGRAMS])
def test_ngram_join_finds_the_groups_of_all_pairs(docs, empty, monkeypatch, block_ngrams):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block_ngrams)
    found = {r.doc_id: r for r in ngram_join.link_near_duplicates(docs).collect()}
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        sets[row.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert {i: (len(s), group[i]) for i, s in sets.items()} == {
        i: (found[i].n_shingles, found[i].component_id) for i in sets}
    assert sum(group[i] != i for i in group) > 10
    assert ngram_join.link_near_duplicates(empty).count() == 0


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(9)
    passages = [_text(rng, 30, 10_000) for _ in range(3)]
    texts = [f"{_text(rng, 60, 10_000)} {passages[i % 3]} {_text(rng, 60, 10_000)}" for i in range(90)]
    rows = [*enumerate(texts), (90, texts[0] + " more")]
    compared, links = [], ngram_join._links

    def counted(rows, products, sets):
        compared.append(products.select("node").distinct().count())
        return links(rows, products, sets)

    monkeypatch.setattr(ngram_join, "_links", counted)
    found = {r.doc_id: r.component_id for r in ngram_join.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**{i: i for i in range(90)}, 90: 0}
    assert compared == [2, 0]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_alike_sets_have_a_part_in_common(percent):
    rng = np.random.default_rng(1)
    sets = ngram_join.NgramSets(3, percent, pd.DataFrame({"kind": [], "hash": [], "level": []}))
    n_alike = 0
    for _ in range(3000):
        values = rng.integers(0, 1 << 62, int(np.exp(rng.uniform(0, 6)))).astype(np.uint64)
        most = len(values) * (100 - percent) // percent + 1
        one, new = np.unique(values), values[:rng.integers(0, most + 1)] + np.uint64(1 << 62)
        other = np.unique(np.concatenate([values[rng.integers(0, most + 1):], new]))
        if 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other)):
            n_alike += 1
            assert len(np.intersect1d(sets.parts(one), sets.parts(other)))
    assert n_alike > 500


def test_a_clean_text_stays_beside_a_copy_with_its_id(spark):
    rng = random.Random(8)
    one, other = _text(rng, 60), _text(rng, 60)
    rows = [(1, one), (5, one + " more"), (5, other), (6, other + " more"), (None, one)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(1, one), (5, other), (None, one)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_later_copies_of_line_runs_go(spark, empty):
    rng = random.Random(2)
    own = [_text(rng, 12, 10_000) for _ in range(40)]
    passage = [_text(rng, 20, 10_000) for _ in range(3)]
    short = [_text(rng, 10, 10_000)]
    texts = [[*own[:5], *passage, *short], [*short, own[5], *passage, own[6]], [*passage], [*own[:3]], [*passage[:2], own[7]]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)] + [(9, None), (10, "")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_runs(docs).collect()}
    kept = [texts[0], [*short, own[5], own[6]], [], texts[3], texts[4]]
    assert found == {**{i: "\n".join(t) for i, t in enumerate(kept)}, 9: None, 10: ""}
    assert {r.doc_id for r in line_dedup.drop_repeated_runs(docs).collect()} == {0, 1, 3, 4, 9, 10}
    assert line_dedup.remove_repeated_runs(empty).count() == 0


def test_benchmark_matches_are_those_of_every_window(spark, docs, empty):
    sources = {r.doc_id: r.text for r in docs.where("doc_id < 60").collect()}
    long = " ".join(sources[i] for i in (1, 2))
    items = {"a": long, "b": "changed", "c": None, "d": "never seen before", "e": long}
    table = spark.createDataFrame([*items.items(), (None, "w1")], "item_id string, text string")
    found = decontaminate.find_benchmark_matches(docs, table)
    found = found.withColumn("n_hit", decontaminate.matched_words(found.matches)).where("doc_id is not null")
    windows = defaultdict(set)
    for item, text in items.items():
        words = re.findall(r"[^\W_]+", text or "")
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    n_found = 0
    for row in found.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, having = set(), set()
        for i in range(len(words)):
            for size in {len(w) for w in windows}:
                if tuple(words[i:i + size]) in windows and i + size <= len(words):
                    hit.update(range(i, i + size))
                    having |= windows[tuple(words[i:i + size])]
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), having)
        n_found += bool(hit)
    assert n_found > 5
    clean = decontaminate.remove_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.where("n_words = 'kept'").count() > 0
    assert decontaminate.remove_contaminated(empty, table).count() == 0


def test_short_items_remove_no_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "a clean text"), (2, "so " + passage)], "doc_id long, text string")
    items = spark.createDataFrame([("short", "clean"), ("long", passage + " eleven")], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()] == [1]


def test_prefix_hashes_compare_spans():
    a, b = fingerprints.PrefixHashes("xx the same text, then this"), fingerprints.PrefixHashes("the same text, then that")
    assert a.common_extension(3, b, 0) == len("the same text, then th")
    assert a.span(3, 11) == b.span(0, 8) != b.span(1, 9)
    rng = random.Random(3)
    one, two = _text(rng, 300), _text(rng, 300, 9000)
    prints = [fingerprints.PrefixHashes(t).fingerprint() for t in (one, one[:1000] + two[:500], two, "", "a")]
    assert fingerprints.likeness(prints[0], prints[0]) == 1
    # Half of both texts' spans are common; the standard error of an estimate from 64 values is 0.06.
    assert abs(fingerprints.likeness(prints[0], prints[1]) - 0.5) < 0.19
    assert fingerprints.likeness(prints[0], prints[2]) < 0.1
    assert fingerprints.likeness(prints[3], prints[4]) == 0


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": "ba lo mi tu ne".split(), "bb": "kre stov zhi gra pül".split()}
    rng = random.Random(4)

    def say(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))

    examples = spark.createDataFrame([(lang, say(lang, 60)) for lang in sounds for _ in range(30)] + [(None, "x"), ("aa", None)],
                                     "lang string, text string")
    model = language_id.CompressionClassifier(language_id.learn_dictionaries(examples), 0.01)
    assert all(model.classify(say(lang, n))[0] == lang for lang in sounds for n in (4, 30, 900) for _ in range(10))
    assert [model.classify(t)[0] for t in (None, "", "12 !", "\u00bd \u00b2 \u2460")] == ["und"] * 4


def test_nearest_examples_are_exact():
    rng = random.Random(6)
    vectors = []
    for _ in range(500):
        weights = np.array([rng.random() for _ in range(4)])
        vectors.append(dict(zip(rng.sample(range(40), 4), weights / np.linalg.norm(weights))))
    index = toxicity.BlockMaxIndex(vectors, 40)
    for query, found in zip(vectors[:50], index.nearest(vectors[:50], 6)):
        scores = [(round(sum(w * v.get(t, 0) for t, w in query.items()), 6), -i) for i, v in enumerate(vectors)]
        expected = [-i for s, i in sorted(scores, reverse=True)[:6] if s > 0]
        assert [i for _, i in found] == expected


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(7)
    bad = ["glarbish", "snorfle", "vexmook"]
    rows = [(i, _text(rng, 40) + (" " + " ".join(rng.sample(bad, 2)) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    examples = spark.createDataFrame([*rows[:300], (None, "x", 1), (999, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(examples)
    counter = toxicity.FragmentCounter(list(model.chosen))
    scores = [score for score, _ in model.scores([counter.count(text) for _, text, _ in rows[300:]])]
    assert all((score >= 0.7) == bool(label) for score, (_, _, label) in zip(scores, rows[300:]))
    assert model.scores([counter.count(None)])[0][0] < 0.3


def test_toxicity_without_examples(spark):
    model = toxicity.learn_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    texts = spark.createDataFrame([("some words",), ("",), (None,)], "text string")
    found = texts.select(toxicity.toxicity_of(texts.text, model).alias("found")).collect()
    assert [(r.found.score, r.found.evidence) for r in found] == [(0.0, [])] * 3


def test_templates_fold_and_refuse():
    folded = chat_template.Template("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}")
    assert list(folded.render()) == [("abcd", False)]
    for source in ("{{ f() }}", "{{ x.__class__() }}", "{% if x %}", "{% for x %}{% endfor %}", "{{ [1] }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.Template(source)


def test_conversations_are_read_back(spark, monkeypatch):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "", None, "a\n<|b", "%0A"]
    turns = [(c, t, role, said[(c + t) % 6]) for c in range(6) for t, role in enumerate(("system", "user", "assistant\nx", "assistant"))]
    frame = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(frame).collect()
    for row in formatted:
        expected = [(r or "", s or "") for c, _, r, s in [*turns, (None,) * 4] if c == row.conv_id]
        assert chat_format.read_turns(row.text) == expected
        spans = [chat_format.unescape(row.text[a:b]) for a, b in zip(row.loss_start, row.loss_end)]
        assert spans == [s for r, s in expected if r == "assistant"]
    assert len(formatted) == 7


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.c", "int x;"), ("a/b/c/y.c", None),
             ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."), ("z.c", "the license"),
             ("a/b/own.c", "x\n# Licensed under CC BY 4.0.\ny"), (None, "")]
    frame = spark.createDataFrame([(*file, "g", i) for i, file in enumerate(files)], "path string, text string, grant string, below int")
    found = license_scan.scan_licenses(frame)
    assert {(r.path, r.grant, r.below) for r in found.collect()} == {(path, "g", i) for i, (path, _) in enumerate(files)}
    assert license_scan.scan_licenses(frame.limit(0)).isEmpty()
    assert {r.path: (r.license, r.origin, r.license_path) for r in found.collect()} == {
        "a/LICENSE": ("MIT", "notice", None), "a/x.c": ("MIT", "inherited", "a/LICENSE"),
        "a/b/c/y.c": ("Apache-2.0", "inherited", "a/b/COPYING.txt"), "a/b/COPYING.txt": ("Apache-2.0", "notice", None),
        "z.c": (None, None, None), "a/b/own.c": ("CC-BY-4.0", "notice", None), None: (None, None, None)}


GPL_HEADER = """/* frob.c - turns frobs
 * Copyright (C) 2009 A. Writer. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program; if not, write to the Free Software
 * Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA.
 */
int frob(int x) { return x ^ 1; }
"""


def test_whole_licence_texts_and_headers_are_found(spark):
    texts = Path(license_scan.__file__).with_name("license_texts")
    holder = "Copyright (c) The Regents of the University of California.\nAll rights reserved.\n\n"
    bsd = (texts / "BSD-3-Clause.txt").read_text().replace("the copyright holder nor", "the University nor")
    bsd = bsd.replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND").replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR")
    files = {f"{name}/COPYING": (name, (texts / f"{name}.txt").read_text())
             for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause")}
    files |= {
        "bsd/LICENSE": ("BSD-3-Clause", holder + bsd), "gpl.c": ("GPL-2.0", GPL_HEADER),
        "gpl3.c": ("GPL-3.0", GPL_HEADER.replace("either version 2", "either version 3")),
        "lgpl.c": ("LGPL-2.1", GPL_HEADER.replace("version 2\n", "version 2.1\n").replace("GNU General", "GNU Lesser General")),
        "wrapped.py": ("Apache-2.0", "# Licensed under the Apache\n# License, Version 2.0.\nx = 1"),
        "both.py": ("MIT", "# All rights reserved.\n# Released under the MIT License."),
        "reserved.py": ("LicenseRef-all-rights-reserved", "# Copyright 2020 A. Writer. All rights reserved.")}
    frame = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    found = license_scan.scan_licenses(frame.union(spark.createDataFrame([("GPL-2.0/src/x.c", "int x;")], frame.schema)))
    assert {r.path: r.license for r in found.collect()} == {
        **{path: name for path, (name, _) in files.items()}, "GPL-2.0/src/x.c": "GPL-2.0"}
