"""Licences of files: notices found by similarity to templates, then inherited from licence files.

A file is held against whole licence texts and standard headers, and where it has none of them, its lines and
sentences against short notices, by the cosine of sparse TF-IDF vectors. "All rights reserved" counts only
where no licence is found. A file with a notice of its own has that licence. Any other file has the licence of the nearest directory above it that
has a licence file (``LICENSE``, ``LICENCE``, ``COPYING``, with any ending); directories are matched by
joining each file's ancestor paths with the licence files' directories.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailspark.llm.license_passages import PassageMatcher, license_passages

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"
#: Notices of one sentence, by SPDX identifier.
LICENSE_TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
_TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Frequent words of running text, in several languages.
_EVERYDAY = frozenset("all and any are by code form in is mit of or person the this to under use v with without work".split())
#: The end of a sentence, or a line without words, as between the paragraphs of a comment.
_SENTENCE_END = re.compile(r"[.!?](?=\s|$)|\n[^\w\n]*(?=\n)")


@dataclass(frozen=True)
class NoticeMatcher:
    """Finds the notice in a text that is most similar to a template."""

    templates: tuple[tuple[str, str], ...]
    least: float

    @cached_property
    def idf(self) -> dict[str, float]:
        """By term; a term that no template has is as rare as can be."""
        having = Counter(t for _, text in self.templates for t in set(_TERM.findall(text.lower())))
        return {t: 1 + math.log((1 + len(self.templates)) / (1 + n)) for t, n in having.items()}

    def vector(self, text: str) -> dict[str, float]:
        rare = 1 + math.log(1 + len(self.templates))
        weights = {t: (1 + math.log(n)) * self.idf.get(t, rare) for t, n in Counter(_TERM.findall(text.lower())).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    @cached_property
    def vectors(self) -> list[tuple[str, dict[str, float]]]:
        return [(name, self.vector(text)) for name, text in self.templates]

    @cached_property
    def anchors(self) -> re.Pattern[str]:
        """Finds lines and sentences that can be similar enough. Some terms of a template, as long as together
        they stay below the least cosine, can't make a match without one of its other terms. Everyday words
        are the first to be left out, then the lightest of the others."""
        needed = set()
        for _, vector in self.vectors:
            left = self.least ** 2
            for term in sorted(vector, key=lambda t: (0, -vector[t], t) if t in _EVERYDAY else (1, vector[t], t)):
                if vector[term] ** 2 < left:
                    left -= vector[term] ** 2
                else:
                    needed.add(term)
        return re.compile(r"(?<![^\W_])(?:" + "|".join(map(re.escape, sorted(needed))) + r")(?![^\W_])")

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """Licence and cosine of the best match among the lines and sentences; the first of equal ones; nulls
        if there is none."""
        found: tuple[str | None, float | None] = (None, None)
        lowered = (text or "").lower()
        seen, ends = set(), None
        for match in self.anchors.finditer(lowered):
            if ends is None:
                ends = [0, *(m.end() for m in _SENTENCE_END.finditer(lowered)), len(lowered)]
            line_end = lowered.find("\n", match.end())
            line = lowered.rfind("\n", 0, match.start()) + 1, line_end if line_end >= 0 else len(lowered)
            after = bisect_right(ends, match.start(), hi=len(ends) - 1)
            for passage in (line, (ends[after - 1], ends[after])):
                if passage in seen:
                    continue
                seen.add(passage)
                vector = self.vector(lowered[slice(*passage)])
                for name, template in self.vectors:
                    cosine = sum(w * vector.get(t, 0.0) for t, w in template.items())
                    rank = name != ALL_RIGHTS_RESERVED, cosine - 1e-9
                    if cosine >= self.least and rank > (found[0] not in (None, ALL_RIGHTS_RESERVED), found[1] or 0.0):
                        found = (name, min(1.0, cosine))
        return found


def notice_of(text: Column, templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES, least: float = 0.75) -> Column:
    """A struct of the ``license`` and ``similarity`` of each text's notice; nulls without one."""
    passages, notices = PassageMatcher(license_passages(), least), NoticeMatcher(templates, least)

    @pandas_udf("license string, similarity double")
    def best(texts: pd.Series) -> pd.DataFrame:
        whole = passages.best(texts.tolist())
        return pd.DataFrame([w if w[0] else notices.best(t) for w, t in zip(whole, texts)], columns=["license", "similarity"])

    return best(text)


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES,
                  least: float = 0.75) -> DataFrame:
    """The licence of every file (``path``, ``text``).

    Returns the other columns of ``files`` with ``path``, ``license``, ``similarity``, and ``origin``:
    ``notice`` for the file's own, ``inherited`` for that of ``license_path``, or null where nothing is
    found. Of several licence files in a directory the most similar one counts, then the first by path.
    Files without a path inherit nothing.
    """
    found = files.withColumn("_notice", notice_of(F.col("text"), templates, least)).drop("text", "license", "similarity")
    found = found.select("*", F.col("_notice.license").alias("license"), F.col("_notice.similarity").alias("similarity"))
    found = found.drop("_notice", "origin", "license_path")

    grants = found.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(
        _folder(F.col("path")).alias("folder")).agg(F.min(F.struct(
            (-F.col("similarity")).alias("order"), F.col("path").alias("license_path"), "license", "similarity")).alias("grant"))
    # Folders that hold files without a notice, each once, with all folders above them.
    folders = found.where("license is null and path is not null").select(_folder(F.col("path")).alias("below")).distinct()
    parts = F.split("below", "/")
    depths = F.sequence(F.lit(0), F.when(F.col("below") == "", 0).otherwise(F.size(parts)))
    above = folders.select("below", F.explode(depths).alias("depth")).withColumn(
        "folder", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    nearest = above.join(grants, "folder").groupBy(F.col("below").alias("_below")).agg(F.max_by("grant", "depth").alias("_grant"))

    own = F.col("license").isNotNull()
    joined = found.withColumn("_below", F.when(~own, _folder(F.col("path")))).join(nearest, "_below", "left")
    return joined.select(
        *[c for c in found.columns if c not in ("license", "similarity")],
        F.coalesce("license", "_grant.license").alias("license"),
        F.coalesce("similarity", "_grant.similarity").alias("similarity"),
        F.when(own, "notice").when(F.col("_grant").isNotNull(), "inherited").alias("origin"),
        F.when(~own, F.col("_grant.license_path")).alias("license_path"))
