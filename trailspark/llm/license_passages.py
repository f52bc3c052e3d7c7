"""Whole licence texts and standard headers, found in files by similarity.

Words are compared without line breaks, punctuation and comment marks, so a header is found as one passage
however it is wrapped. Short phrases that a file has in common with a template say where in the file the
template lies; the passage there is held against the template by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

from functools import cache, cached_property
from importlib import resources

import numpy as np

from trailspark.llm.word_hashes import ALPHANUMERIC, hash_words, mix

_GNU = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version. This "
    "{work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")
_GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"))
_CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"), ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"))

#: Headers that licences ask for, and sentences that only one licence's text has, by SPDX identifier.
LICENSE_HEADERS = (
    *((spdx, _GNU.format(work=work, name=name, version=version))
      for spdx, name, version in _GNU_LICENSES for work in ("program", "library")),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
     "specifically designed to ensure cooperation with the community in the case of network server software."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
     "specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
     "not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.mozilla.org/MPL/"),
    *((spdx, f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for spdx, name in _CREATIVE_COMMONS),
    *((spdx, "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
       f"of this Creative Commons {name} 4.0 International Public License") for spdx, name in _CREATIVE_COMMONS),
)
PHRASE_WORDS = 4
#: A passage has at least this share of a template's phrases, in about the same places.
LEAST_PHRASES = 1 / 16
CHUNK_TEXTS = 256


@cache
def license_passages() -> tuple[tuple[str, str], ...]:
    """All headers and whole licence texts, by SPDX identifier."""
    folder = resources.files("trailspark.llm").joinpath("license_texts")
    files = sorted((f for f in folder.iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return (*LICENSE_HEADERS, *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files))


def _phrases(words: np.ndarray) -> np.ndarray:
    """A hash of the phrase that begins at each word."""
    n = max(len(words) - PHRASE_WORDS + 1, 0)
    value = np.zeros(n, np.uint64)
    for k in range(PHRASE_WORDS):
        value = mix(value * np.uint64(0x100000001B3) + words[k:k + n])
    return value


class PassageMatcher:
    """Finds the passage of a text that is most similar to one of the ``templates`` (name, text)."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.templates, self.least = templates, least

    def __reduce__(self):
        return PassageMatcher, (self.templates, self.least)

    @cached_property
    def words(self) -> list[np.ndarray]:
        hashes, counts = hash_words([text for _, text in self.templates], ALPHANUMERIC)
        return np.split(hashes, np.cumsum(counts)[:-1])

    @cached_property
    def idf(self) -> tuple[np.ndarray, np.ndarray]:
        """All words of templates, sorted, and their weights."""
        words, having = np.unique(np.concatenate([np.unique(w) for w in self.words]), return_counts=True)
        return words, 1 + np.log((1 + len(self.words)) / (1 + having))

    def vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words and their weights; a word that no template has is as rare as can be."""
        distinct, counts = np.unique(words, return_counts=True)
        known, idf = self.idf
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        weights = (1 + np.log(counts)) * np.where(known[at] == distinct, idf[at], 1 + np.log(1 + len(self.words)))
        return distinct, weights / np.linalg.norm(weights)

    @cached_property
    def vectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [self.vector(words) for words in self.words]

    @cached_property
    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The phrases that a template has once, sorted, with template and place; and their number by template."""
        found = []
        for k, words in enumerate(self.words):
            phrase, place, count = np.unique(_phrases(words), return_index=True, return_counts=True)
            once = count == 1
            found.append((phrase[once], np.full(once.sum(), k), place[once]))
        phrase, template, place = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(phrase, kind="stable")
        return phrase[order], template[order], place[order], np.bincount(template, minlength=len(self.words))

    def best(self, texts: list[str | None]) -> list[tuple[str | None, float | None]]:
        """Name and cosine of each text's best match; the first of equal ones; nulls if there is none."""
        return [found for i in range(0, len(texts), CHUNK_TEXTS) for found in self._best_of_chunk(texts[i:i + CHUNK_TEXTS])]

    def _best_of_chunk(self, texts: list[str | None]) -> list[tuple[str | None, float | None]]:
        words, counts = hash_words(texts, ALPHANUMERIC)
        ends = np.cumsum(counts)
        phrase, template, place, n_phrases = self.phrases
        found = _phrases(words)
        low = np.searchsorted(phrase, found)
        at = np.flatnonzero(phrase[np.minimum(low, len(phrase) - 1)] == found)
        sizes = np.searchsorted(phrase, found[at], "right") - low[at]
        entry = np.repeat(low[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        at = np.repeat(at, sizes)
        text = np.searchsorted(ends, at, "right")
        pair = text * len(self.words) + template[entry]
        begin = at - place[entry]
        order = np.lexsort((begin, pair))
        pair, begin = pair[order], begin[order]

        best: list[tuple[str | None, float | None]] = [(None, None)] * len(texts)
        edges = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
        for first, last in zip(edges[:-1], edges[1:]):
            i, k = divmod(int(pair[first]), len(self.words))
            if last - first < LEAST_PHRASES * n_phrases[k]:
                continue
            start, end = self._span(begin[first:last], len(self.words[k]))
            cosine = self._cosine(words[max(start, ends[i] - counts[i]):min(end, ends[i])], k)
            if cosine >= self.least and cosine > (best[i][1] or 0.0) + 1e-9:
                best[i] = self.templates[k][0], min(1.0, cosine)
        return best

    @staticmethod
    def _span(begins: np.ndarray, length: int) -> tuple[int, int]:
        """Where a template lies, from where it would begin by each of its phrases, in order: most of these
        places are close together; added and missing words move them a little."""
        upto = np.searchsorted(begins, begins + 8 + length // 8, "right")
        first = int(np.argmax(upto - np.arange(len(begins))))
        return int(begins[first]), int(begins[upto[first] - 1]) + length

    def _cosine(self, words: np.ndarray, template: int) -> float:
        distinct, weights = self.vector(words)
        known, own = self.vectors[template]
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        return float((weights * np.where(known[at] == distinct, own[at], 0.0)).sum())
