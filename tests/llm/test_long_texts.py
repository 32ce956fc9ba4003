"""Very long or malformed texts, made up for the tests: every operator finishes, with a defined result."""

import time

import numpy as np
from pyspark.sql import functions as F

from chartcast.llm import language_profiles, main_text, packing, quality, secrets, token_ids


def test_long_runs_of_white_space(spark):
    text = "word " * 25 + " " * 1_000_000 + "end"
    df = spark.createDataFrame([(text,)], "text string")
    stats = df.select(quality.text_statistics(F.col("text")).alias("s")).select("s.*").first()
    assert (stats.n_words, stats.word_chars) == (26, 103)
    pieces = df.select(packing.token_pieces(F.col("text"), token_ids.default_tokenizer()).alias("p")).first().p
    assert sum(p.length for p in pieces) == len(token_ids.load(token_ids.default_tokenizer()).encode(text, add_special_tokens=False).ids) + 1


def test_long_paths_are_no_secrets(spark):
    row = spark.createDataFrame([("a/1-" * 25_000,)], "text string").select(secrets.secret_spans(F.col("text")).alias("s")).first()
    assert row.s == []


def test_unclosed_tags_take_no_longer_than_others():
    began = time.monotonic()
    main_text.main_text_of("<a " * 100_000 + "<p>" + "word " * 30, {})
    assert time.monotonic() - began < 20


def test_adverts_in_any_element_are_left_out():
    page = (
        "<body><article><h1 class='header'>Title</h1><p>" + "word " * 30 + "</p><p class='ad'>Buy now<p>more <img class='ad'>"
        "<span class='sponsored'>cheap <span>really</span> cheap</span> text</p></article></body>"
    )
    assert main_text.main_text_of(page, {}) == "Title\n" + " ".join(["word"] * 30) + "\nmore text"


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("en", "the cat and the dog")] + [("en", "spam spam spam")] * 1000, "lang string, text string")
    ranked = language_profiles.learn_profiles(labelled)
    grams = language_profiles.profile(np.concatenate([language_profiles.gram_codes(t) for t in ("the cat and the dog", "spam spam spam")]))
    assert set(ranked["en"]) == set(grams.view(np.int64).tolist())
    assert language_profiles.Profiles(ranked).guess("½ ² 12") == ("und", 0.0)
