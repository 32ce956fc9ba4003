"""Language identification from labelled samples.

Two identifiers are provided:

* :func:`english_gate` - a word vote: a text is English when more of its words belong
  to the English sample vocabulary than to any other language's.
* :func:`fit_char_profiles` / :func:`detect_language` - a character n-gram naive Bayes
  model, fitted with ``groupBy`` and applied to whole batches of texts in the tasks.

For the word vote, texts are exploded to tokens inside their partition; the resource side is
joined by hash, and counts are combined map-side per text, so the shuffle carries one
partial row per text and language rather than every token.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcast.functions.text import letter_tokens, substrings_of_length

ENGLISH = "en"


def sample_vocabulary(samples: DataFrame) -> DataFrame:
    """Distinct (token, lang) pairs of the labelled samples."""
    return samples.select("lang", F.explode(letter_tokens(F.col("text"))).alias("token")).distinct()


def _languages(samples: DataFrame) -> list[str]:
    # The label set of the samples: a handful of language codes.
    return sorted(r[0] for r in samples.select("lang").distinct().collect())


def english_gate(texts: DataFrame, samples: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """Per text: ``n_en`` English-vocabulary tokens and ``english``.

    ``english`` holds when ``n_en`` is positive and strictly greater than the count of
    every other language. Texts without tokens get ``n_en = 0`` and ``english = false``.
    """
    langs = _languages(samples)
    # Texts without tokens, and tokens that no language knows, keep a row without a language.
    tokens = texts.select(*id_cols, F.explode_outer(letter_tokens(F.col(text_col))).alias("token"))
    counts = tokens.join(sample_vocabulary(samples), "token", "left").groupBy(*id_cols).agg(
        *[F.count_if(F.col("lang") == lang).cast("int").alias(f"n_{lang}") for lang in langs]
    )
    n_en = F.col(f"n_{ENGLISH}") if ENGLISH in langs else F.lit(0)
    others = [F.col(f"n_{lang}") for lang in langs if lang != ENGLISH]
    beats_all = F.lit(True)
    for other in others:
        beats_all = beats_all & (n_en > other)
    return counts.select(*id_cols, n_en.alias("n_en"), ((n_en > 0) & beats_all).alias("english"))


# --- character n-gram identifier -------------------------------------------------------------

NGRAM_SIZES = (1, 2, 3)


def padded_letters(text: Column) -> Column:
    """The lower-cased letters of a text, with a space before and after each word."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), F.lit(" "))


def char_ngrams(letters: Column, sizes: tuple[int, ...] = NGRAM_SIZES) -> Column:
    """Character n-grams of a text's ``padded_letters``."""
    all_grams = F.flatten(F.array(*[substrings_of_length(letters, size) for size in sizes]))
    return F.filter(all_grams, lambda g: F.trim(g) != "")


def fit_char_profiles(samples: DataFrame) -> DataFrame:
    """Naive Bayes profiles ``(lang, gram, log_count, log_norm)`` with add-one smoothing.

    ``log_count = ln(count + 1)`` and ``log_norm = ln(total grams of lang + distinct grams)``
    so a text scores ``sum(n * log_count) - n_total * log_norm`` per language.
    """
    letters = samples.select("lang", padded_letters(F.col("text")).alias("letters"))
    grams = letters.select("lang", F.explode(char_ngrams(F.col("letters"))).alias("gram"))
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    vocab_size = counts.select("gram").distinct().agg(F.count(F.lit(1)).alias("v"))
    norms = totals.select("lang", F.log(F.col("total") + vocab_size.scalar()).alias("log_norm"))
    return counts.join(F.broadcast(norms), "lang").select(
        "lang", "gram", F.log(F.col("c") + 1).alias("log_count"), "log_norm"
    )


# Bits of a character's number, and characters looked up at once.
CHARACTER_BITS = 21
CHARACTERS_AT_ONCE = 1_000_000


def gram_sums(texts: pd.Series, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text of letters and spaces: its number of n-grams, and for each language the sum of their counts.

    ``grams`` holds the known n-grams in rising order, each as one number made of its characters' numbers.
    """
    sizes = texts.str.len().to_numpy()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    text, left = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    sums, codes, blank = np.zeros((len(texts), counts.shape[1] + 1)), np.zeros_like(letters), np.ones(len(letters), bool)
    for size in range(1, max(NGRAM_SIZES) + 1):
        last = np.append(letters[size - 1:], np.zeros(min(size - 1, len(letters)), np.int64))
        codes, blank = codes << CHARACTER_BITS | last, blank & (last == ord(" "))
        if size in NGRAM_SIZES:
            used = (left >= size) & ~blank
            place = np.minimum(np.searchsorted(grams, codes[used]), len(grams) - 1)
            known = grams[place] == codes[used]
            sums[:, 0] += np.bincount(text[used], minlength=len(texts))
            for k in range(counts.shape[1]):
                sums[:, k + 1] += np.bincount(text[used][known], counts[place[known], k], len(texts))
    return sums


def detect_language(texts: DataFrame, profiles: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """Most likely language of each text; null when the text holds no letter.

    Every language is scored for every text, also where none of its n-grams occurs. The tasks look
    the n-grams up in the profiles, which hold one row for each short n-gram of a language.
    """
    learned = profiles.toPandas()
    norms = learned.groupby("lang")["log_norm"].first().sort_index()
    langs = list(norms.index)
    by_gram = learned.pivot(index="gram", columns="lang", values="log_count").fillna(0.0)
    codes = np.array([functools.reduce(lambda code, c: code << CHARACTER_BITS | ord(c), gram, 0) for gram in by_gram.index], dtype=np.int64)
    order = np.argsort(codes)
    grams, counts = codes[order], by_gram.to_numpy(dtype=float)[order]

    @F.pandas_udf("array<double>")
    def sums_of(letters: pd.Series) -> pd.Series:
        parts = letters.groupby(letters.str.len().cumsum() // CHARACTERS_AT_ONCE)
        return pd.Series([row for _, part in parts for row in gram_sums(part, grams, counts)])

    if not langs:
        return texts.select(*id_cols, F.lit(None).cast("string").alias("lang")).distinct()
    found = texts.select(*id_cols, sums_of(F.coalesce(padded_letters(F.col(text_col)), F.lit(""))).alias("sums"))
    sums = found.groupBy(*id_cols).agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(len(langs) + 1)])
    scores = [F.struct((F.col(f"s{k}") - F.col("s0") * float(norms[lang])).alias("score"), F.lit(lang).alias("lang")) for k, lang in enumerate(langs, 1)]
    best = F.array_max(F.array(*scores))["lang"]
    return sums.select(*id_cols, F.when(F.col("s0") > 0, best).alias("lang"))
