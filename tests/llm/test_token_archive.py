"""Token archives: codes against their theory, archives by exact round trips. All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from chartcast.llm import token_archive, token_ids
from chartcast.session import work_path


def huffman_cost(counts):
    """Total bits of an unlimited Huffman code."""
    waiting, total = sorted(counts), 0
    while len(waiting) > 1:
        a, b, *waiting = waiting
        total += a + b
        waiting = sorted([*waiting, a + b])
    return total


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    free = token_archive.code_lengths(counts, 18)
    assert (free * counts).sum() == huffman_cost(counts.tolist())
    tight = token_archive.code_lengths(counts, 4)
    assert tight.max() == 4 and sum(0.5 ** tight.astype(float)) <= 1
    # No other lengths of at most 4 bits that satisfy Kraft's inequality cost less.
    best = min(
        (np.repeat([1, 2, 3, 4], sizes) * -np.sort(-counts)).sum()
        for sizes in ((a, b, c, 12 - a - b - c) for a in range(3) for b in range(5) for c in range(9) if a + b + c <= 12)
        if sizes[0] / 2 + sizes[1] / 4 + sizes[2] / 8 + sizes[3] / 16 <= 1
    )
    assert (tight * counts).sum() == best
    assert token_archive.code_lengths(np.array([7])).tolist() == [1] and len(token_archive.code_lengths(np.array([], dtype=int))) == 0
    with pytest.raises(ValueError):
        token_archive.code_lengths(np.ones(5), 2)


def test_packed_ids_come_back(monkeypatch):
    rng = np.random.default_rng(1)
    for n, kinds in ((1, 1), (127, 2), (128, 3), (5000, 900), (70_000, 30_000)):
        ids = (rng.pareto(0.3, n) * 3).clip(0, kinds - 1).astype(np.int64) * 2
        used, counts = np.unique(ids, return_counts=True)
        code = token_archive.Code(used, token_archive.code_lengths(counts))
        packed, checkpoints = token_archive.pack_ids(ids, *code.words())
        assert (token_archive.unpack_ids(packed, checkpoints, n, code.tables()) == ids).all()


def test_archived_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 500)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["night", "day", "é", "<|endoftext|>", "\n\n"]) for _ in range(rng.randrange(200))) for _ in range(80)]
    rows = [(k * 3, text, "x") for k, text in enumerate(texts)] + [(None, "no id", ""), (-5, None, ""), (-5, "", ""), (6, texts[2], ""), (400, "a" + " " * 1_000_000, "")]
    path = work_path(spark, "archive-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7)
    token_archive.write_archive(docs, path, token_ids.default_tokenizer())
    found = sorted(token_archive.read_archive(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    tokenizer, at = token_ids.load(token_ids.default_tokenizer()), 0
    expected = sorted((r[0] is not None, r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows)
    for row, (_, doc_id, ids) in zip(found, expected):
        assert (row.doc_id, row.start, np.frombuffer(row.ids, dtype="<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_empty_tables_and_whole_queries(spark, tmp_path):
    made = [(2, "two words"), (1, None)]
    for rows, expected in (([], []), (made, [(1, 0, 1), (2, 1, 3)])):
        root = f"{tmp_path}/{len(rows)}"
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
        found = token_archive.archived_documents(spark, root)
        assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        rows = sorted(found.collect())
        assert [tuple(r)[:3] for r in rows] == expected
        assert not rows or rows[0].ids_crc32 == zlib.crc32(bytes(4))
