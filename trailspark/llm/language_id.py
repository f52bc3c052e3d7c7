"""Language identification by compression.

Each language is a zstandard raw-content dictionary: a sample of its text. A text is written once with
every dictionary, and the language whose dictionary leaves the fewest bytes wins. The margin is how
many bytes the runner-up needs more, as a share of its own bytes; a narrow margin means that the text
fits two languages alike (mixed or empty of content), and the text is rejected.

Texts are lower-cased and stripped of ASCII digits and punctuation, then compressed in short blocks, so
that every part of a long text is held against the dictionary and not against the text itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNDETERMINED = "und"
BLOCK_BYTES = 1000
#: Texts below this many bytes are repeated before they are compressed: a compressor gives up on
#: matches that save only a byte or two, and these are all that a short text has.
SHORT_BYTES = 300
SHORT_REPEATS = 4
#: A margin is measured in whole bytes, so that of a shorter text says too little to reject it.
JUDGED_BYTES = 150

_DROPPED = bytes(c for c in range(33, 128) if not chr(c).isalpha())
_SPACED = bytes(32 if c < 33 else c for c in range(256))


@dataclass(frozen=True)
class LanguageDictionaries:
    """One raw-content dictionary per language, in the languages' alphabetical order."""

    languages: tuple[str, ...]
    contents: tuple[bytes, ...]


def _plain(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(_SPACED, _DROPPED)


def learn_dictionaries(examples: DataFrame, *, lang_col: str = "lang", text_col: str = "text",
                       texts_per_language: int = 400, chars_per_text: int = 400) -> LanguageDictionaries:
    """Dictionaries from labelled texts: pieces of ``texts_per_language`` different ones, of
    ``chars_per_text`` characters each.

    The sample, and where in its text a piece begins, is chosen by a hash of the text. So it doesn't depend
    on row order, every part of a text can serve, and a text that is repeated counts once. Rows without a
    language or a text are left out.
    """
    text = F.col(text_col)
    starts = F.greatest(F.length(text) - chars_per_text + 1, F.lit(1))
    pieces = (examples.select(F.col(lang_col).cast("string").alias("lang"),
                              F.substring(text, F.pmod(F.xxhash64(text), starts).cast("int") + 1, F.lit(chars_per_text)).alias("piece"))
              .where("lang is not null and piece rlike '\\\\p{L}'").distinct()
              .withColumn("order", F.xxhash64("piece")))
    chosen = (pieces.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece")))
              .where(F.col("n") <= texts_per_language))
    texts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(_plain(row.piece))
    languages = tuple(sorted(texts))
    return LanguageDictionaries(languages, tuple(b" ".join(texts[lang]) for lang in languages))


class CompressionClassifier:
    """Measures a text against every dictionary."""

    def __init__(self, dictionaries: LanguageDictionaries, narrow_margin: float):
        self.languages = dictionaries.languages
        self.narrow_margin = narrow_margin
        self.long = [self._compressor(c, strategy=1, min_match=4, search_log=1) for c in dictionaries.contents]
        self.short = [self._compressor(c, strategy=3, min_match=3, search_log=4) for c in dictionaries.contents]

    @staticmethod
    def _compressor(content: bytes, **settings):
        import zstandard

        params = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=17, chain_log=17, write_content_size=False, write_checksum=False,
            write_dict_id=False, **settings)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 that grows with the margin, and whether it is accepted."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        plain = _plain(text)
        if len(plain) < SHORT_BYTES:
            compressors, blocks = self.short, [(plain + b" ") * SHORT_REPEATS]
        else:
            compressors, blocks = self.long, [plain[i:i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for c, lang in zip(compressors, self.languages))
        margin = 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]
        accepted = margin >= self.narrow_margin or len(plain) < JUDGED_BYTES
        return sizes[0][1], 1 - 0.5 ** (1 + margin / max(self.narrow_margin, 1e-9)), accepted


def language_of(text: Column, dictionaries: LanguageDictionaries, narrow_margin: float = 0.01) -> Column:
    """A struct of each text's ``lang`` (``und`` without a letter), ``score`` and ``accepted``.

    Rejected are texts without letters and those whose margin is below ``narrow_margin``. Of equally
    good languages the first in the alphabet is named.
    """
    made: list[CompressionClassifier] = []

    @pandas_udf("lang string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(CompressionClassifier(dictionaries, narrow_margin))
        return pd.DataFrame([made[0].classify(t) for t in texts], columns=["lang", "score", "accepted"])

    return classify(text)


def keep_identified(docs: DataFrame, dictionaries: LanguageDictionaries, narrow_margin: float = 0.01) -> DataFrame:
    """The documents whose language is accepted, with their columns as they were."""
    accepted = language_of(F.col("text"), dictionaries, narrow_margin)["accepted"]
    return docs.where(accepted)
