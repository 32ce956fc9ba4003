"""Reports and the corpus pipeline on whole small tables, against plain Python. All rows are made up for the tests."""

import hashlib
import random
import re

import pytest
import xxhash

import corpus_pipeline
from chartcast.llm import decontamination, simhash

rng = random.Random(11)
VOCABULARY = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


PASSAGE, SHORT = prose(30), "Zebra, quagga"
ITEMS = [(10, PASSAGE), (9, PASSAGE + " " + prose(15)), (9, SHORT), (7, prose(12)), (None, "!?"), (5, None)]
COPIED = prose(90)
DOCS = [
    (1, prose(80)), (2, f"{prose(40)} {PASSAGE.upper()}. {prose(30)}"), (3, f"{prose(50)} zebra--QUAGGA {prose(20)}"),
    (4, " ".join(PASSAGE.split()[:9]) + " x " + prose(60)), (5, " ".join(PASSAGE.split()[3:13]) + " x " + prose(60)),
    (6, None), (7, ""), (8, " \n\t"), *[(k, COPIED) for k in range(20, 30)], (None, prose(70)), (31, prose(3)), (31, prose(3)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with odd rows and columns of clashing names, and one of empty tables."""
    folders = []
    for name, docs, items in (("odd", DOCS, ITEMS), ("empty", [], [])):
        folder = tmp_path_factory.mktemp(name)
        rows = [(i, text, "en", "web", "x", -1) for i, text in docs]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, item string, print int").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        folders.append(str(folder))
    return folders


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected_leak(text):
    words, hit, ids = benchmark_words(text), set(), set()
    for item_id, item in ITEMS:
        sought = benchmark_words(item)
        size = min(10, len(sought))
        windows = {tuple(sought[k : k + size]) for k in range(len(sought) - size + 1)} if size else set()
        starts = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
        hit |= {k + n for k in starts for n in range(size)}
        ids |= {str(item_id)} if starts else set()
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_contaminated_documents_equal_a_search_for_every_window(spark, tables):
    found = decontamination.contaminated_documents(spark, tables[0])
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i, *expected_leak(text))) for i, text in DOCS)
    assert [expected_leak(text)[2] for _, text in DOCS[:5]] == [0, 2, 1, 0, 2]
    assert decontamination.contaminated_documents(spark, tables[1]).count() == 0


def test_without_a_benchmark_nothing_is_hit(spark, tables):
    docs, none = (spark.read.parquet(f"{folder}/{name}.parquet") for folder, name in zip(tables, ("documents", "benchmark")))
    found = decontamination.contamination(docs, none)
    assert found.columns == [*docs.columns, "_leak"] and found.filter("_leak.n_hit = 0 and size(_leak.items) = 0").count() == len(DOCS)


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, tables):
    prints = [expected_print(text) for _, text in DOCS]
    component = [i for i, _ in DOCS]
    for _ in DOCS:
        near = [[c for p, c in zip(prints, component) if (p ^ q).bit_count() <= 4 and c is not None] for q in prints]
        component = [min(ids, default=None) for ids in near]
    expected = sorted(repr((i, f"{p:016x}", c)) for (i, _), p, c in zip(DOCS, prints, component))
    assert sorted(map(repr, map(tuple, simhash.near_duplicates(spark, tables[0]).collect()))) == expected
    assert simhash.near_duplicates(spark, tables[1]).count() == 0


def test_the_pipeline_packs_each_clean_text_once(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0]).toPandas()
    ids = [None if i != i else int(i) for i in packed["doc_id"]]
    # Left out: leaks, texts of too few words, and all copies but the first.
    assert sorted(ids, key=repr) == sorted([1, 4, 20, None], key=repr)
    assert len(corpus_pipeline.run(spark, tables[1]).take(1)) == 0
