"""Packing keeps every token once, in full sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm.byte_tokens import rank_file
from marketbars.llm.packing import pack_documents
from marketbars.llm.packing_plan import plan
from tests.llm.rows import documents, prose


@pytest.mark.parametrize("lengths", [[], [5], [100] * 3, [60] * 1000, [1] * 7, None, [99] * 500 + [1] * 20, [33, 33, 34] * 40])
def test_plan_places_every_token_once(lengths):
    rng = random.Random(4)
    lengths = [min(99, int(rng.expovariate(0.05)) + 1) for _ in range(5000)] if lengths is None else [n % 100 for n in lengths]
    counts = np.bincount(lengths, minlength=100)
    placements, sequences = plan(counts, 100)
    tails, taken = {}, [[] for _ in range(sequences)]
    for p in placements:
        for number in range(p.low, p.high):
            tails.setdefault((p.source, number), []).append((p.start, p.length))
            taken[p.sequence + number - p.low].append((p.offset, p.length))
    assert set(tails) == {(n, i) for n in range(1, 100) for i in range(counts[n])}
    for (length, _), parts in tails.items():
        assert sum(n for _, n in parts) == length
        assert [start for start, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    filled = []
    for parts in taken:
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        filled.append(sum(n for _, n in parts))
    assert all(n == 100 or n & (n - 1) == 0 for n in filled)


def test_few_documents_are_cut():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.exp(rng.normal(5.5, 1.2, 50_000)).astype(int) % 2048, minlength=2048)
    placements, sequences = plan(counts, 2048)
    assert sum(p.high - p.low for p in placements) - counts[1:].sum() < 0.03 * sequences


def test_pieces_give_the_library_s_ids_back(spark):
    texts = ["a <|endoftext|> b", "Ünïcode  text,\n\n it's 12 %", None, "", " ".join(prose(7, 9000)), *(" ".join(prose(i, 20 * i)) for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs.repartition(3), rank_file(), 512).withColumn("sum", F.crc32("ids")).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.doc_tokens == len(ids) and p.sum == zlib.crc32(p.ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total == 512 or total & (total - 1) == 0


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark)
    firsts = pack_documents(docs, rank_file()).where("start = 0")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    assert ids(firsts) == ids(docs)
    assert pack_documents(docs.limit(0), rank_file()).collect() == []
