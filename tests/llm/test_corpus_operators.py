"""Operators on whole tables, against brute force. All rows are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from chartcast.llm import chat_windows, components, packing, quality, simhash, token_ids, url_templates


def test_best_two_fit_swaps_and_uses_up_all_pieces():
    # Greedy filling leaves a gap of 1 beside 6 and 3; two pieces of 2 close it.
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == (1, {6: 1, 2: 2})
    rng = random.Random(1)
    counts = {length: rng.randrange(1, 50) for length in rng.sample(range(1, 1025), 300)}
    patterns = packing.best_two_fit(counts)
    used = {length: sum(times * p.get(length, 0) for times, p in patterns) for length in counts}
    assert used == counts and all(sum(k * n for k, n in p.items()) <= 1024 for _, p in patterns)


def test_packed_documents_fill_sequences_without_gaps(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(60).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (None, "x")], docs.schema)
    rows = packing.pack_documents(docs.unionByName(odd), token_ids.default_tokenizer()).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 1024
    assert (rows["doc_id"] == -2).sum() == 2 and (rows["doc_id"] == -1).sum() == 1
    assert packing.pack_documents(docs.limit(0), token_ids.default_tokenizer()).count() == 0


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(2)
    values = {0}
    for _ in range(40):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(8)}
    prints = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    expected = {p: p for p in prints}
    for _ in prints:
        before = dict(expected)
        for p in prints:
            expected[p] = min(expected[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 4)
        if expected == before:
            break
    assert {p: roots.get(p, p) for p in prints} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(3, text), (2, text), (2, text), (7, "quite another text of some words"), (None, text), (None, "alone and without a number"), (9, None), (8, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1)))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone and without a number"), (2, text), (7, rows[3][1]), (8, "")]


def test_groups_stay_apart_where_ids_are_repeated_or_null(spark):
    long = {name: " ".join(f"{name}{k}" for k in range(3000)) for name in "abc"}
    near = long["c"] + " " + " ".join(f"more{k}" for k in range(20))
    prints = [simhash.fingerprint_of(text.encode()) for text in (long["c"], near)]
    assert 0 < (prints[0] ^ prints[1]).bit_count() <= simhash.MAX_BITS
    rows = [(1, long["a"]), (2, long["a"]), (1, long["b"]), (3, long["b"]), (None, long["c"]), (None, near)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "c"), (1, "a"), (1, "b")]


def test_rows_are_found_again_from_one_bit_each(spark):
    rows = spark.range(0, 200_000, 1, 3).select(F.monotonically_increasing_id().alias("_row"))
    chosen = rows.filter("_row % 7 in (0, 3)")
    bits = simhash.row_bits(chosen)
    found = rows.join(bits, simhash.holds_row(F.col("_row")), "left_semi")
    assert bits.count() <= 12 and found.count() == chosen.count() and found.exceptAll(chosen).isEmpty()


def test_quality_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    rows = [(k, " ".join(rng.choice(vocabulary) for _ in range(80)), "en", "web") for k in range(300)]
    junk = [(1000, " ".join(w + "$$$" for w in rows[0][1].split()), "en", "web"), (1001, "a b " * 40, "en", None), (1002, None, None, None)]
    judged = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows + junk, "doc_id int, text string, lang string, source string")).collect()}
    assert {k for k, r in judged.items() if not r._kept} == {1000, 1001, 1002}
    assert judged[1001]._stats.n_repeat_words == 80 and judged[1002]._stats.n_words == 0


def test_quality_rejects_junk_that_makes_up_much_of_a_source(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    texts = [[rng.choice(vocabulary) for _ in range(80)] for _ in range(500)]
    rows = [(k, " ".join(w + "$" * rng.randrange(2, 5) if k < 200 else w for w in words), "en", "web") for k, words in enumerate(texts)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert {r.doc_id for r in judged.filter("_kept").collect()} == set(range(200, 500))


def test_quality_estimates_do_not_jump_as_a_source_grows(spark):
    """In two languages alike, the source "own" has one document fewer and one more than the weight of its language."""
    rng = random.Random(8)

    def text(longest):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, longest))) for _ in range(80))

    own, others = [text(9) for _ in range(quality.LANGUAGE_WEIGHT + 1)], [text(15) for _ in range(300)]
    rows = [(lang, source, t) for lang, texts in (("a", own[:-2]), ("b", own)) for source, texts in (("own", texts), ("other", others)) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = {r.group: r for r in quality.estimates(docs.select("lang", "source", quality.text_statistics(F.col("text")).alias("_stats"))).collect()}
    assert len(found) == 4
    less, more, other = (found[f"language {name}"].centre[0] for name in ("a source own", "b source own", "a source other"))
    assert abs(less - more) < 0.2 and other - more > 2


def test_windows_keep_the_budget_and_learn_each_answer_once(spark):
    turns = [(1, 0, "system", "Be <kind> \\ brief")]
    for k in range(1, 41):
        turns.append((1, k, "user" if k % 2 else "assistant", f"turn {k} </turn> " + "word " * (k % 7 * 5)))
    turns += [(2, None, None, None), (2, 1, "assistant", "x" * 2000)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    windows = chat_windows.formatted_windows(df, budget=200)
    read = windows.select("conv_id", "window", "n_repeated", "loss_spans", "formatted", chat_windows.read_back(F.col("formatted")).alias("turns")).orderBy("conv_id", "window").collect()
    first = [w for w in read if w.conv_id == 1]
    assert len(first) > 3 and all(w.turns[0].text == turns[0][3] for w in first)
    assert [t.text for w in first for t in w.turns[w.n_repeated :]] == [t[3] for t in turns[:41]]
    learned = [w.formatted[s.start : s.end] for w in first for s in w.loss_spans]
    assert len(learned) == 20 and learned[0].startswith("turn 2 \\l/turn\\g")


def test_windows_repeat_the_last_turns_that_fit(spark):
    turns = [(1, k, "user", "." * n) for k, n in enumerate([700, 300, 400, 100, 650])]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    windows = chat_windows.formatted_windows(df, budget=1000).orderBy("window").collect()
    # Before the last window, the turn of 100 signs fits, but not the one of 400 before it.
    assert [w.n_repeated for w in windows] == [0, 0, 2, 1]


def test_windows_keep_the_budget_of_the_tokenizer(spark):
    # Made-up turns.
    texts = ["今天天气很好，我们去公园散步吧。" * 2, "Сегодня хорошая погода, пойдём гулять. " * 2, "<<\\>> \n\n\t <a>" * 6, "The cat sat on the mat. " * 5]
    size = lambda text: len(token_ids.load(token_ids.default_tokenizer()).encode(text, add_special_tokens=False).ids)
    df = spark.createDataFrame([(k % 4, k, "user", texts[k % 4]) for k in range(80)], "conv_id int, turn int, role string, text string")
    counted = {r.text: size(r.written) for r in df.select("text", chat_windows.written(F.col("role"), F.col("text")).alias("written")).distinct().collect()}
    exact = df.join(spark.createDataFrame(list(counted.items()), "text string, tokens int"), "text")
    safe, full = ([size(w.formatted) for w in chat_windows.formatted_windows(turns, budget=300).collect()] for turns in (df, exact))
    assert max(safe) <= 300 and 250 < max(full) <= 300 and len(full) < len(safe)


def test_urls_follow_the_longest_rule_then_their_branch(spark):
    urls = ["http://A.org/x?y", "http://b.example.org/es/1", "http://example.org/en/12", "ftp://x.net/de/5#z", "http://org", None, "no scheme"]
    urls += [f"http://shop.com/de/{k}" for k in range(9)] + ["http://shop.com/fr/1"]
    rows = {r.page_id: r for r in url_templates.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    got = [(rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) for k in range(7)]
    assert got == [
        ("a.org", "/x", "org/", "allow"), ("b.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"), ("x.net", "/de/5", None, "allow"), ("org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"),
    ]
    assert rows[8].verdict == "block" and rows[16].verdict == "allow" and len(rows) == len(urls)


def test_urls_without_examples_follow_their_template_on_other_hosts(spark):
    urls = [f"http://{host}.example.org/{part}/{k}" for host in "abcdef" for part in ("es", "fr") for k in range(3)]
    asked = {"http://shop.net/es/1": "block", "http://shop.net/fr/1": "allow", "http://shop.com/es/1": "block", "http://shop.com/fr/2": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *asked])), "page_id int, url string")
    rows = {r.page_id: r.verdict for r in url_templates.judged_urls(pages).collect()}
    assert [rows[len(urls) + k] for k in range(len(asked))] == list(asked.values())
