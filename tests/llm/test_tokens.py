"""Packing and token files: exact round trips of the ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sublife.llm.packing import hilbert, packed
from sublife.llm.storage import scratch_path
from sublife.llm.token_files import read_tokens, write_tokens

TEXTS = [None, "", " ", "Hello  world\n\n new\tline ", "it's 2024, isn't it?", "ÀÉ ñandú 東京 🙂", "<|endoftext|> in a text", "x<|endoftext|>Y <|startoftext|>",
         "the same text", "the same text", "word " * 3000, "x" * 2500, "\x00 \x1c   odd spaces"]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "key") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")


def encoded(name, end, control=False):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    model.encode_special_tokens = not control
    return {i * 3: [*model.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("control", [False, True])
def test_pieces_restore_all_documents(docs, control):
    rows = packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), control=control).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.length > 0
        ids[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == encoded("byte_bpe_50k.json", 0, control)
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert total <= 1024 and total & (total - 1) == 0


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = points[np.argsort(hilbert(points, 3))]
    assert sorted(hilbert(points, 3)) == list(range(512))
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("control", [False, True])
def test_token_files_read_back(spark, docs, control):
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=2, control=control)
    want, start = encoded("word_bpe_49k.json", 2, control), 0
    for row in read_tokens(spark, path).orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, row.tokens) == (start, len(want[row.doc_id]), want[row.doc_id])
        start += row.n_tokens
    assert start == sum(map(len, want.values()))
    plan = read_tokens(spark, path).select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "tokens" not in plan.replace("n_tokens", "").replace("/tokens-", "")


def test_nothing_to_encode(spark, docs):
    path = scratch_path(spark, "tokens")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(docs.limit(0), path, model, end=2)
    assert read_tokens(spark, path).count() == 0
    assert packed(docs.limit(0), model.replace("word_bpe_49k", "byte_bpe_50k")).count() == 0
