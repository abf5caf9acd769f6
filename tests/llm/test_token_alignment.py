"""Token alignment against a version that walks both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketbars.llm import token_alignment
from marketbars.llm.byte_tokens import rank_file
from marketbars.llm.perfect_hash import PerfectHash
from marketbars.llm.token_alignment import align_documents, piece_file
from tests.llm.rows import documents, prose


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 31, 20_000)).astype(np.uint32)
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(50_000, dtype=np.uint32), keys)
    assert (table.find(others) == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


def walk(text, tokenizer, pieces):
    """(a ids, b ids, linked pairs, groups) of a text, token by token."""
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    sizes_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    sizes_a = [len(tokenizer.id_to_token(i)) for i in a.ids]  # one character stands for one byte
    ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum(sizes_b).tolist()
    pairs, groups, i, j, own_a, own_b = [], [], 0, 0, [], []
    while i < len(a.ids):
        pairs.append((a.ids[i], b[j]))
        end_a, end_b = ends_a[i], ends_b[j]
        if end_a <= end_b:
            own_a.append(str(a.ids[i]))
            i += 1
        if end_b <= end_a:
            own_b.append(str(b[j]))
            j += 1
        if end_a == end_b:
            groups.append(",".join(own_a) + "|" + ",".join(own_b))
            own_a, own_b = [], []
    return a.ids, b, pairs, ";".join(groups)


@pytest.mark.parametrize("table_pairs", [1 << 22, 40])
def test_alignment_equals_a_walk(spark, monkeypatch, table_pairs):
    """With few pairs in a table, several tables are used one after another."""
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table_pairs)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = ["Größe  und\n\tMaß 漢字 🙂", "<|endoftext|> <s> it's", "x", *(" ".join(prose(i, 30)) for i in range(12)), None, ""]
    walked = [walk(text, tokenizer, pieces) if text else ([], [], [], "") for text in texts]
    counts = Counter(pair for _, _, pairs, _ in walked for pair in pairs)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in align_documents(docs, rank_file(), piece_file()).collect()}
    for i, (a, b, pairs, groups) in enumerate(walked):
        row = found[i]
        assert (row.n_a, row.n_b, row.n_links, row.groups) == (len(a), len(b), len(pairs), groups)
        assert row.n_groups == groups.count("|")
        assert row.n_best == sum(counts[p] == best[p[1]] for p in pairs)
        assert row.count_sum == sum(counts[p] for p in pairs)


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark)
    run = lambda df: align_documents(df, rank_file(), piece_file())
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    assert ids(run(docs)) == ids(docs)
    assert run(docs.limit(0)).collect() == []
