"""Worked cases for the steps from tokens to weighted terms. All texts are made up for the tests."""

import math

from chartcast.operators import corpus, topics

TERMS = [("a", 0, "moon"), ("a", 1, "love"), ("a", 2, "moon"), ("b", 0, "love"), ("b", 1, "rain"), ("c", 0, "love")]


def terms_of(spark):
    return spark.createDataFrame(TERMS, "doc_id string, pos int, term string")


def test_lemmas_come_first_then_the_longest_suffix_that_leaves_a_stem(spark):
    rules = spark.createDataFrame(
        [("lemma", "ran", "running", None), ("suffix", "ing", "", 3), ("suffix", "nning", "n", 2), ("suffix", "s", "", 4), ("suffix", "ings", "X", 5)],
        "rule_kind string, source string, target string, min_stem int",
    )
    tokens = spark.createDataFrame([("ran",), ("ran",), ("sings",), ("kings",), ("bus",), ("singing",)], "token string")
    found = {r.token: r.term for r in corpus.normalize_vocabulary(tokens, rules).collect()}
    # "ran" has the lemma "running", whose ending "nning" is longer than "ing"; "bus" is too short to lose its "s".
    assert found == {"ran": "run", "sings": "sing", "kings": "king", "bus": "bus", "singing": "sing"}


def test_frequent_terms_are_removed_and_documents_stay(spark):
    terms = terms_of(spark)
    frequent = corpus.frequent_terms(terms, limit=2)
    assert [tuple(r) for r in frequent.collect()] == [("love", 3)]  # "moon" occurs exactly twice
    kept = corpus.remove_frequent_terms(terms, frequent)
    docs = spark.createDataFrame([("a",), ("b",), ("c",)], "doc_id string")
    assert {r.doc_id: r.terms for r in corpus.preprocess(docs, kept).collect()} == {"a": ["moon", "moon"], "b": ["rain"], "c": []}


def test_dictionary_counts_and_its_limits(spark):
    docs = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "doc_id string")
    processed = corpus.preprocess(docs, terms_of(spark))
    dictionary = corpus.build_dictionary(processed)
    assert sorted(map(tuple, dictionary.collect())) == [("love", 3, 3), ("moon", 1, 2), ("rain", 1, 1)]
    prune = lambda **limits: [tuple(r) for r in corpus.prune_dictionary(dictionary, 4, **limits).orderBy("term_id").collect()]
    assert prune(no_below=1, no_above=0.75) == [("love", 0, 3), ("moon", 1, 1), ("rain", 2, 1)]
    assert prune(no_below=1, no_above=0.5) == [("moon", 0, 1), ("rain", 1, 1)]
    assert prune(no_below=2, no_above=1.0) == [("love", 0, 3)]
    assert prune(no_below=1, no_above=1.0, keep_n=2) == [("love", 0, 3), ("moon", 1, 1)]
    pruned = corpus.prune_dictionary(dictionary, 4, no_below=1, no_above=1.0, keep_n=2)
    bow = corpus.bag_of_words(processed, pruned)
    assert sorted(map(tuple, bow.collect())) == [("a", 0, "love", 1), ("a", 1, "moon", 2), ("b", 0, "love", 1), ("c", 0, "love", 1)]
    weights = {(r.doc_id, r.term_id): r.weight for r in corpus.tfidf_weights(bow, pruned, 4).collect()}
    love, moon = math.log2(4 / 3), 2 * math.log2(4)
    assert math.isclose(weights["a", 0], love / math.hypot(love, moon)) and math.isclose(weights["a", 1], moon / math.hypot(love, moon))
    assert math.isclose(weights["b", 0], 1) and len(weights) == 4


def test_topics_are_ranked_and_spread_over_columns(spark):
    weights = spark.createDataFrame([("a", 2, 0.25), ("a", 0, 0.25), ("a", 1, 0.5), ("x", 0, 1.0)], "doc_id string, topic int, weight double")
    ranked = topics.rank_topics(weights).filter("doc_id = 'a'").orderBy("rank").collect()
    assert [(r["rank"], r.topic) for r in ranked] == [(1, 1), (2, 0), (3, 2)]
    songs = spark.createDataFrame([("a",), ("a",), ("b",)], "song_id string")
    assert sorted(map(tuple, topics.topic_features(songs, weights, k=3).collect())) == [("a", 0.25, 0.5, 0.25), ("b", 0.0, 0.0, 0.0)]
