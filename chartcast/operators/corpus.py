"""Lyrics corpus preparation: tokens, normalised terms, dictionary, counts and TF-IDF.

Documents stay in their partitions while they are tokenised; word lists (stop words,
lemma and suffix rules, the pruned dictionary) are resource tables joined by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartcast.functions.text import letter_tokens
from chartcast.operators.common import first_per_group, lower_trim

MIN_TOKEN = 4
MAX_TOKEN = 15
FREQUENT_LIMIT = 750
NO_BELOW = 15
NO_ABOVE = 0.5
KEEP_N = 100_000


def stopword_set(stopwords: DataFrame) -> DataFrame:
    """Stop words of every language, lower-cased and trimmed, without repeats."""
    return stopwords.select(lower_trim(F.col("token")).alias("token")).filter(F.col("token") != "").distinct()


def tokenize_documents(docs: DataFrame, stopwords: DataFrame, text_col: str = "lyrics") -> DataFrame:
    """``(doc_id, pos, token)``: letter runs of 4 to 15 characters that are not stop words.

    ``pos`` counts kept tokens from 0.
    """
    tokens = F.filter(
        letter_tokens(F.col(text_col)), lambda t: (F.length(t) >= MIN_TOKEN) & (F.length(t) <= MAX_TOKEN)
    )
    exploded = docs.select("doc_id", F.posexplode(tokens).alias("raw_pos", "token")).join(
        stopword_set(stopwords), "token", "left_anti"
    )
    w = Window.partitionBy("doc_id").orderBy("raw_pos")
    return exploded.select("doc_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "token")


def normalize_vocabulary(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``(token, term)`` for each distinct token: its lemma, then the longest matching suffix rule.

    A suffix rule applies when the lemma ends with its source and at least ``min_stem``
    characters remain. Every ending of a lemma is generated so that rules are found with
    an equi-join instead of a comparison with every rule.
    """
    distinct = tokens.select("token").distinct()
    lemmas = rules.filter(F.col("rule_kind") == "lemma").select(F.col("source").alias("token"), F.col("target").alias("lemma_t"))
    lemmas = first_per_group(lemmas, ["token"], [F.asc("lemma_t")])
    with_lemma = distinct.join(lemmas, "token", "left").select("token", F.coalesce("lemma_t", "token").alias("lemma"))
    suffixes = rules.filter(F.col("rule_kind") == "suffix").select(
        F.col("source").alias("ending"), F.col("target").alias("replacement"), "min_stem"
    )
    n = F.length("lemma")
    endings = with_lemma.select(
        "token",
        "lemma",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: F.substr(F.col("lemma"), -k))).alias("ending"),
    )
    applicable = endings.join(suffixes, "ending").filter(
        F.length("lemma") - F.length("ending") >= F.coalesce(F.col("min_stem"), F.lit(0))
    )
    best = first_per_group(applicable, ["token"], [F.length("ending").desc(), F.asc("replacement")])
    stemmed = best.select(
        "token",
        F.concat(F.substring("lemma", 1, F.length("lemma") - F.length("ending")), F.col("replacement")).alias("stem"),
    )
    return with_lemma.join(stemmed, "token", "left").select("token", F.coalesce("stem", "lemma").alias("term"))


def with_terms(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return tokens.join(vocabulary, "token").select("doc_id", "pos", "term")


def frequent_terms(terms: DataFrame, limit: int = FREQUENT_LIMIT) -> DataFrame:
    """Terms occurring more than ``limit`` times over the whole corpus."""
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit)


def remove_frequent_terms(terms: DataFrame, frequent: DataFrame) -> DataFrame:
    return terms.join(frequent.select("term"), "term", "left_anti").select("doc_id", "pos", "term")


def preprocess(docs: DataFrame, kept_terms: DataFrame) -> DataFrame:
    """Each document's terms in position order (repeats kept); an empty list when none."""
    lists = kept_terms.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("l"))
    return docs.select("doc_id").join(lists, "doc_id", "left").select(
        "doc_id", F.coalesce(F.transform("l", lambda x: x["term"]), F.array().cast("array<string>")).alias("terms")
    )


def build_dictionary(processed: DataFrame) -> DataFrame:
    """Vocabulary with document frequency ``df`` and collection frequency ``cf``."""
    per_doc = processed.select("doc_id", F.explode("terms").alias("term")).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def prune_dictionary(
    dictionary: DataFrame, n_docs: int, no_below: int = NO_BELOW, no_above: float = NO_ABOVE, keep_n: int = KEEP_N
) -> DataFrame:
    """Terms in at least ``no_below`` and at most ``no_above * n_docs`` documents, the
    ``keep_n`` most frequent, numbered from 0 by (df descending, term).

    The top-``keep_n`` selection runs as a per-partition top-k, so the numbering window
    sees at most ``keep_n`` rows.
    """
    kept = dictionary.filter((F.col("df") >= no_below) & (F.col("df") <= F.lit(no_above * n_docs)))
    top = kept.orderBy(F.desc("df"), F.asc("term")).limit(keep_n)
    w = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_id"), "df")


def bag_of_words(processed: DataFrame, pruned: DataFrame) -> DataFrame:
    """``(doc_id, term_id, term, tf)`` for the dictionary terms of each document."""
    terms = processed.select("doc_id", F.explode("terms").alias("term"))
    # The pruned dictionary holds at most keep_n rows.
    joined = terms.join(F.broadcast(pruned.select("term", "term_id")), "term")
    return joined.groupBy("doc_id", "term_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_weights(bow: DataFrame, pruned: DataFrame, n_docs: int) -> DataFrame:
    """``tf * log2(n_docs / df)``, normalised to unit length per document."""
    raw = bow.join(F.broadcast(pruned.select("term_id", "df")), "term_id").select(
        "doc_id", "term_id", (F.col("tf") * F.log2(F.lit(float(n_docs)) / F.col("df"))).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term_id", F.try_divide(F.col("raw"), norm).alias("weight"))
