"""Token ids of documents in ORC files.

Documents are written in ascending order of their ids, each as one row with
its token ids.  ORC packs the ids with integer run-length encoding and keeps
minima and maxima per stripe and row group and a Bloom filter of the document
ids, so readers work stripe by stripe in parallel and a look-up by document
id skips almost all of the data.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from operator import attrgetter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.worker import remembered, sized_slices
from marketbars.session import work_dir
from marketbars.sources.tables import read_table

#: Appended to every document.
END_ID = 1
#: Text encoded at once; a worker takes many times this memory for its words and ids, and keeps some of it afterwards.
TEXT_BYTES = 4 << 20
#: Encoded words that a Python worker remembers before it starts anew.
REMEMBERED = 500_000
#: Signs that often stand right behind a word.
PUNCTUATION = ".,!?;:*%$&#"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

TOKEN_ROW = "doc_id long, ids array<int>"


class WordEncoder:
    """Encodes texts with the word vocabulary and remembers what it has encoded.

    The vocabulary drops white space and never joins characters across it, or
    letters with the punctuation behind them.  So each distinct word is encoded
    once, words of letters alone without the search for places to split.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.model = self.whole.model
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.ids: dict[str, bytes] = {}

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        merge, number = self.model.tokenize, attrgetter("id")
        for i in range(0, len(words), 4096):
            plain = self.whole.normalizer.normalize_str(" ".join(words[i : i + 4096]))
            [(spelled, _)] = self.to_bytes.pre_tokenize_str(plain)
            for word in spelled.split("Ġ"):  # how the vocabulary spells a space
                yield array("i", map(number, merge(word))).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        ids = self.ids
        encoded = list(map(ids.get, pieces))
        unseen = [i for i, found in enumerate(encoded) if found is None]
        pieces = [pieces[i] for i in unseen]
        words = [piece.rstrip(PUNCTUATION) for piece in pieces]
        words = [word if word.isalpha() else piece for word, piece in zip(words, pieces, strict=True)]
        behind = [piece[len(word) :] for word, piece in zip(words, pieces, strict=True)]
        letters, others = [], []
        for part in {*words, *behind}.difference(ids):
            alone = part.isalpha() and (part.isascii() or normalize("NFC", part).lower().isalpha())
            (letters if alone else others).append(part)
        ids.update(zip(letters, self._encode_letters(letters), strict=True))
        for part, found in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False), strict=True):
            ids[part] = array("i", found.ids).tobytes()
        for i, word, rest in zip(unseen, words, behind, strict=True):
            encoded[i] = ids[word] + ids[rest] if rest else ids[word]
        return encoded

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole texts, each with the end id behind them."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # Special tokens must keep their case; for all else it does not matter.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        pieces = self._encode_pieces(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        ids = _lists(np.frombuffer(b"".join(pieces), np.int32), lengths).take(words.indices).flatten()
        stops = np.cumsum(lengths[words.indices.to_numpy()])[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]
        return _lists(np.insert(ids.to_numpy(), stops, END_ID), np.diff(stops, prepend=0) + 1)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = remembered(("word encoder", tokenizer_json), lambda: WordEncoder(tokenizer_json))
    for batch in sized_slices(batches, "text", TEXT_BYTES):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoder.encode(batch.column("text"))], names=["doc_id", "ids"])


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) into ORC files under ``path``.

    Rows go in ascending order of doc_id, those without one first; ``place``
    keeps the order of rows that share an id.  A null or empty text holds just
    the end id.  An empty table gives an empty data set.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(lambda batches: _encode(batches, tokenizer_json), TOKEN_ROW)
    tokens.withColumn("place", F.monotonically_increasing_id()).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids, place) as written; filters on doc_id skip stripes and row groups."""
    return spark.read.schema(f"{TOKEN_ROW}, place long").orc(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("place"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "place", "n_tokens", "ids_crc32"],
        )


def token_layout(tokens: DataFrame) -> DataFrame:
    """Where each document of a token data set starts in the whole id stream, its length and checksum.

    The part of ``place`` above bit 33 numbers the written partitions; one sum
    for each of them is gathered on the driver.
    """
    spark = tokens.sparkSession
    read = store(tokens.mapInArrow(_digest, "doc_id long, place long, n_tokens long, ids_crc32 long"), "token-digests")
    read = read.withColumn("part", F.shiftright("place", 33))
    before, starts = 0, []
    for part, total in sorted(read.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts.append((part, before))
        before += total
    offsets = spark.createDataFrame(starts, "part long, part_start long")
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = read.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return within.join(offsets, "part").select(
        "doc_id", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_file(folder: str | None = None) -> str:
    """The JSON of the lower-casing 49k-word vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_layout(docs: DataFrame) -> DataFrame:
    """Write the tokens of ``docs`` to a new shared folder and describe them from the files."""
    path = f"{work_dir(docs.sparkSession, 'tokens')}/orc"
    write_tokens(docs, tokenizer_file(), path)
    return token_layout(read_tokens(docs.sparkSession, path))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, as read back."""
    return encoded_layout(read_table(spark, root, "documents"))
