"""Token-id files: flat unsigned integers plus 64-bit document offsets, read by memory map.

A corpus becomes a folder of shards. Shard ``s`` has three flat little-endian files:

* ``s.ids``     - the token ids of its documents, one after another, ``uint16`` where the vocabulary
  fits, else ``uint32``;
* ``s.offsets`` - ``uint64``: where each document begins, and at the end where the last one ends;
* ``s.docs``    - ``int64``: the documents' ids.

Shards follow each other in document order. A shard's place in the whole corpus (its *base*) is the
prefix sum of the token counts of the shards before it, so the files are written in parallel and
never rewritten. The shard table, one small row per shard, is what makes a folder readable: a task
that runs again writes files under a new name, and only the files of the attempt that Spark accepted
are in the table.

Encoding goes through the ``tokenizers`` library. Byte-level BPE works on words, numbers,
punctuation and white space apart, so texts are cut at such places and each distinct part is encoded once.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm.shared_files import open_mapped, write_file
from trailspark.llm.word_ids import WordIds, text_bytes, text_slices

SHARD_SCHEMA = "shard string, first_doc long, n_docs long, n_tokens long, ids_type string"
#: First bytes of the UTF-8 characters that may be white space: ASCII controls and the space, and U+0085 to U+3000.
_MAYBE_SPACE = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]


class TokenEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word once.

    ``end_id`` is appended to every document. The strings of special tokens in a text become these tokens, as
    the library has it.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self.visible = np.ones(256, bool)
        self.visible[_MAYBE_SPACE] = False
        self.letter = np.array([c < 128 and chr(c).isalpha() for c in range(256)])
        self.ends_letters = np.array([32 < c < 127 and not chr(c).isalpha() for c in range(256)])
        self.words = WordIds(self._word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and each text's number of ids; a null text is empty."""
        ids, starts = self.words.ids_of(*text_bytes(texts))
        sizes = np.diff(starts)
        out = np.full(len(ids) + len(sizes), self.end_id, self.dtype)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
        return out, sizes + 1

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """A part begins at a space in front of a visible character, at a single line break between two of them
        and after it, and where ASCII letters end; not within a special token or at the space in front of one."""
        starts = np.zeros(len(data), bool)
        visible = self.visible[data]
        starts[:-1] = (data[:-1] == ord(" ")) & visible[1:]
        starts[1:] |= self.letter[data[:-1]] & self.ends_letters[data[1:]]
        line_break = np.flatnonzero((data[1:-1] == ord("\n")) & visible[:-2] & visible[2:]) + 1
        starts[line_break] = starts[line_break + 1] = True
        for token in self.special.finditer(data):
            starts[max(0, token.start() - 1)] = False
            starts[token.start() + 1:token.end()] = False
        return starts

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).to_pylist()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, sizes.sum()), np.append(0, np.cumsum(sizes))


@lru_cache(maxsize=1)
def token_encoder(tokenizer_json: str, end_id: int) -> TokenEncoder:
    """The encoder of this process; its words stay known from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(tokenizer_json, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, *,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` in ascending order of their ids; returns the shard table.

    ``folder`` is a path that every executor can write to. Documents with a null id are written
    first, as id -1; repeated ids are written as often as they occur. The shard table is read back
    from the folder: ``shard, first_doc, n_docs, n_tokens, ids_type, base``.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer_json, end_id)
        name = uuid.uuid4().hex
        doc_ids, lengths = [np.empty(0, "<i8")], [np.zeros(1, np.int64)]
        with write_file(f"{folder}/{name}.ids") as out:
            for batch in batches:
                doc_ids.append(batch.column(0).to_numpy())
                for texts in text_slices(batch.column(1)):
                    ids, sizes = encoder.encode(texts)
                    out.write(ids.tobytes())
                    lengths.append(sizes)
        doc_ids, offsets = np.concatenate(doc_ids).astype("<i8"), np.cumsum(np.concatenate(lengths)).astype("<u8")
        if not len(doc_ids):
            return
        for suffix, values in (("offsets", offsets), ("docs", doc_ids)):
            with write_file(f"{folder}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{
            "shard": name, "first_doc": int(doc_ids[0]), "n_docs": len(doc_ids), "n_tokens": int(offsets[-1]),
            "ids_type": encoder.dtype.str}])

    ordered = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
                           F.col(text_col).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc", "text"))
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/shards")
    return read_shard_table(spark, folder)


def read_shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in document order, each with its base: the tokens of all shards before it.

    There is one row per shard file, so the prefix sum is taken here, not in a task.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").toPandas()
    shards = shards.sort_values(["first_doc", "n_docs"]).reset_index(drop=True)
    shards["base"] = shards["n_tokens"].cumsum() - shards["n_tokens"]
    return spark.createDataFrame(shards.astype(object).values.tolist(), SHARD_SCHEMA + ", base long")


def read_documents(folder: str, shard: str, ids_type: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document of a shard: its id, its start within the shard, its token ids (a mapped view)."""
    ids = open_mapped(f"{folder}/{shard}.ids", ids_type)
    offsets = open_mapped(f"{folder}/{shard}.offsets", "<u8").astype(np.int64)
    for k, doc in enumerate(open_mapped(f"{folder}/{shard}.docs", "<i8").tolist()):
        yield doc, int(offsets[k]), ids[offsets[k]:offsets[k + 1]]


def describe_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Per document, as read back from the files: its start, its token count and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned crc32 of its
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rows = [(doc, row.base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc, start, ids in read_documents(folder, row.shard, row.ids_type)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
