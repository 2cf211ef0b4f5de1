"""Token ids of a corpus in ORC files, in ascending document order.

ORC run-length encodes the id columns, keeps an index every few thousand rows,
and carries Bloom filters on the document ids, so a reader takes single stripes
in parallel and skips those that cannot hold a document it looks for.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.common import checkpointed, text_bytes
from carelake.session import scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 600_000
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1_000

# A word with the white space before it: byte-level tokens never cross from a
# word into white space, so words can be encoded apart.
_WORD = re.compile(r"\s*\S+|\s+")
# Controls that only one of the two pattern languages counts as white space.
_UNSURE = "\x1c\x1d\x1e\x1f"
# The tokenizer's own cut into contractions, letters, digits, other signs and white space.
_PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_signs() -> dict[int, str]:
    """The printable sign that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Gives the ids of ``encode(text, add_special_tokens=False)`` as
    little-endian 32-bit integers. New words go to the tokenizer's model part by
    part, which costs half as much as its whole chain of steps.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.signs = _byte_signs()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn_part(self, part: str) -> bytes:
        signs = (part if part.isascii() else part.encode().decode("latin-1")).translate(self.signs)
        found = self.parts[part] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(signs)])
        return found

    def _learn(self, word: str) -> bytes:
        parts = [word] if word[0] == " " and word[1:].isalpha() else _PART.findall(word)
        found = self.words[word] = b"".join([self.parts.get(p) or self._learn_part(p) for p in parts])
        return found

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _UNSURE) or any(a in text for a in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        if len(self.words) > REMEMBERED or len(self.parts) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        known = self.words
        return b"".join([known.get(w) or self._learn(w) for w in _WORD.findall(text)])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def token_ids(text: Column, tokenizer_json, end_id: int = END_ID) -> Column:
    """Array of token ids with ``end_id`` last; ``tokenizer_json`` is a broadcast variable."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_json.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        rows = [encoder.encode(t.decode("utf-8", "replace")) + end for t in text_bytes(column)]
        offsets = np.r_[0, np.cumsum([len(r) // 4 for r in rows], dtype=np.int64)].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))

    return encode(text)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write (doc_id, part, n_tokens, ids) as ORC files at ``path``, a new folder.

    Texts are range-partitioned by id before they are encoded, so every file
    covers a range of ids, in order; ``part`` numbers the ranges. The tokenizer
    file is read here and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_last())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "text")
     .select("doc_id", F.spark_partition_id().alias("part"), token_ids(F.col("text"), shared, end_id).alias("ids"))
     .select("doc_id", "part", F.size("ids").cast("long").alias("n_tokens"), "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.stripe.size", STRIPE_BYTES)
     .option("compression", "zstd").orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a filter on doc_id reaches the files' indexes and Bloom filters."""
    return spark.read.schema("doc_id long, part int, n_tokens long, ids array<int>").orc(path)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        ends = np.asarray(ids.offsets)
        data = np.asarray(ids.values).astype("<u4")
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([batch["doc_id"], batch["part"], batch["n_tokens"], pa.array(sums, pa.int64())],
                              names=["doc_id", "part", "n_tokens", "ids_crc32"])


def token_directory(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of stored token ids.

    ``start`` counts the ids of all documents before it. Each part sums its own
    and one short row per part carries the total across. Rows that repeat an id
    follow each other by length and checksum.
    """
    found = checkpointed(read_token_ids(spark, path).mapInArrow(
        _checksums, "doc_id long, part int, n_tokens long, ids_crc32 long"))
    before = (W.unboundedPreceding, -1)
    parts = (found.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(W.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("base")))
    inside = (W.partitionBy("part").orderBy(F.col("doc_id").asc_nulls_last(), "n_tokens", "ids_crc32").rowsBetween(*before))
    return found.join(parts, "part").select(
        "doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens", "ids_crc32")


def stored_directory(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs`` under the shared scratch folder and read their directory back.

    A null text has the end id alone; an empty table gives an empty directory.
    """
    path = scratch_dir(docs.sparkSession, "token-ids")
    write_token_ids(docs, path, tokenizer_file, end_id)
    return token_directory(docs.sparkSession, path)
