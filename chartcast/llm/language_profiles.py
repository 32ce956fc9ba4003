"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a text, commonest first. A document
gets the language whose profile is nearest by the out-of-place distance: the sum, over the
document's n-grams, of how far their ranks in both profiles lie apart.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.llm.tables import read
from chartcast.operators.common import top_n_per_group

PROFILE_SIZE = 300
# Labelled texts that a language's profile is learned from, at most.
TEXTS_PER_LANGUAGE = 200
UNDETERMINED = "und"

OTHERS = re.compile(r"[\W\d_]+")
GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def gram_codes(text: str) -> np.ndarray:
    """All n-grams of one to three letters of a text's words, each as one number; a space marks a word's ends."""
    letters = OTHERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # what is left may be fractions and the like
        return np.zeros(0, dtype=np.uint64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    inside = codes[1:-1] != 32  # no n-gram has a space in its middle
    return np.concatenate([codes[codes != 32], pairs, triples[inside]])


def profile(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The commonest n-grams, most frequent first; ties in order of their codes."""
    grams, counts = np.unique(codes, return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Language profiles, ready for comparing documents with all of them."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.names = sorted(ranked)
        self.grams, self.ranks = [], []
        for name in self.names:
            grams = np.array(ranked[name], dtype=np.int64).view(np.uint64)
            order = np.argsort(grams)
            self.grams.append(grams[order])
            self.ranks.append(order)

    def guess(self, text: str) -> tuple[str, float]:
        """Nearest language, and one minus its distance as a share of the largest possible one."""
        own = profile(gram_codes(text))
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        places, distances = np.arange(len(own)), []
        for grams, ranks in zip(self.grams, self.ranks):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.abs(ranks[at] - places), PROFILE_SIZE)
            distances.append(int(apart.sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (PROFILE_SIZE * len(own))


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """A profile for each non-null ``lang`` with text, from ``TEXTS_PER_LANGUAGE`` of its different texts, chosen by hash."""
    texts = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("_hash"))
    first = top_n_per_group(texts.select("lang", "_hash").distinct(), ["lang"], [F.asc("_hash")], TEXTS_PER_LANGUAGE)
    # A fixed number of hashes for each language; broadcast, so that no text is shuffled to meet them.
    chosen = texts.join(F.broadcast(first), ["lang", "_hash"], "left_semi").groupBy("lang", "_hash").agg(F.min("text").alias("text"))

    def ranked(texts: pd.DataFrame) -> pd.DataFrame:
        grams = profile(np.concatenate([gram_codes(text) for text in texts["text"]]))
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "grams": [grams.view(np.int64).tolist()]})

    rows = chosen.groupBy("lang").applyInPandas(ranked, "lang string, grams array<long>").collect()
    return {row["lang"]: row["grams"] for row in rows if row["grams"]}


def language_of(text: Column, ranked: dict[str, list[int]]) -> Column:
    """Struct of the nearest language and a score from 0 to 1; ``und`` and 0 for null and for texts without a letter."""
    profiles = Profiles(ranked)

    @F.pandas_udf(GUESS)
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.guess(text) for text in texts], columns=["lang", "score"])

    return guess(F.coalesce(text, F.lit("")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, chosen by id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    ranked = learn_profiles(docs.filter(~F.col("held_out")))
    guessed = docs.select("doc_id", "held_out", language_of(F.col("text"), ranked).alias("_guess"))
    return guessed.select("doc_id", "held_out", F.col("_guess.lang").alias("lang_pred"), "_guess.score")
