"""Finding benchmark passages in training documents by winnowing.

Of every 6 successive 5-word grams the one with the smallest hash is a fingerprint. Two
texts that share 10 successive words share the 6 grams in them, and thus a fingerprint.
The fingerprints of documents and benchmark are joined, and each hit is extended along both
texts: a run of 10 or more equal words is a contaminated passage. Benchmark items of fewer
than 10 words count where they occur as a whole.

Most documents share nothing with a benchmark. A table of bits of fixed size, made from all
benchmark fingerprints, tells so without a join; it may let a document pass in vain, but never
holds one back. Only what passes is joined, so clean texts are not shuffled.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.llm.tables import read, stored

GRAM = 5
WINDOW = 6
SPAN = GRAM + WINDOW - 1
# Bits sent to the workers (16 MB) to tell which documents may share a fingerprint with the benchmark.
FILTER_BITS = 1 << 27
# Size of the bitmaps that Spark's aggregate makes.
BITMAP_BYTES = 4096

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
word_hash = partial(xxhash.xxh64_intdigest, seed=0)


def words_of(text: bytes) -> tuple[list[bytes], np.ndarray]:
    words = text.translate(WORD_BYTES).split()
    return words, np.fromiter(map(word_hash, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` successive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
        out ^= out >> np.uint64(29)
    return out


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window."""
    grams = gram_hashes(hashes, GRAM)
    if len(grams) < WINDOW:
        return np.zeros(0, dtype=np.int64), grams[:0]
    smallest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1) + np.arange(len(grams) - WINDOW + 1)
    at = smallest[np.diff(smallest, prepend=-1) != 0]
    return at, grams[at]


def item_marks(hashes: np.ndarray) -> np.ndarray:
    """The hashes under which a benchmark item is found: its fingerprints, or that of all words if they are few."""
    return fingerprints(hashes)[1] if len(hashes) >= SPAN else gram_hashes(hashes, max(1, len(hashes)))


def document_marks(hashes: np.ndarray, short_sizes: list[int], known: np.ndarray) -> np.ndarray:
    """A document's fingerprints, and its grams of the sizes of short items, as far as the bits ``known`` hold them."""
    marks = [fingerprints(hashes)[1], *[gram_hashes(hashes, size) for size in short_sizes]]
    slots = [grams & np.uint64(FILTER_BITS - 1) for grams in marks]
    return np.unique(np.concatenate([
        grams[(known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1] for grams, at in zip(marks, slots)
    ]))


def shared_runs(document: tuple[list[bytes], np.ndarray], item: tuple[list[bytes], np.ndarray]) -> list[tuple[int, int]]:
    """Runs ``(first word, word after the last)`` of a document that the item also has: all of a short item, or ``SPAN`` words and more."""
    (words, hashes), (item_words, item_hashes) = document, item
    size = len(item_words)
    if size < SPAN:
        starts = np.flatnonzero(gram_hashes(hashes, size) == gram_hashes(item_hashes, size)[0]).tolist()
        return [(a, a + size) for a in starts if words[a : a + size] == item_words]
    (at, marks), (item_at, sought) = fingerprints(hashes), fingerprints(item_hashes)
    order = np.argsort(sought, kind="stable")
    low, high = (np.searchsorted(sought[order], marks, side) for side in ("left", "right"))
    shifts = {int(at[n] - item_at[k]) for n in np.flatnonzero(high > low) for k in order[low[n] : high[n]]}
    found = set()
    for shift in shifts:
        start, end = max(0, shift), min(len(words), shift + size)
        equal = hashes[start:end] == item_hashes[start - shift : end - shift]
        edges = (np.flatnonzero(np.diff(equal, prepend=False, append=False)) + start).tolist()
        found |= {(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= SPAN and words[a:b] == item_words[a - shift : b - shift]}
    return sorted(found)


@F.pandas_udf(T.LongType())
def count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(text.translate(WORD_BYTES).split())).astype("int64")


@F.pandas_udf(T.StructType([T.StructField("n_words", T.IntegerType()), T.StructField("marks", T.ArrayType(T.LongType()))]))
def marks_of_items(texts: pd.Series) -> pd.DataFrame:
    hashes = [words_of(text)[1] for text in texts]
    return pd.DataFrame({"n_words": [len(h) for h in hashes], "marks": [np.unique(item_marks(h)).view(np.int64) for h in hashes]})


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def runs_of_pairs(texts: pd.Series, items: pd.Series) -> pd.Series:
    # A document's pairs follow each other, so its words are mostly at hand.
    read = lru_cache(maxsize=2)(words_of)
    return pd.Series([[list(run) for run in shared_runs(read(text), words_of(item))] for text, item in zip(texts, items)], dtype=object)


def known_marks(marks: DataFrame) -> np.ndarray:
    """A bit for every value that the last bits of a benchmark mark take. Its size is fixed, whatever that of the benchmark."""
    slot = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1))
    part = 8 * BITMAP_BYTES
    rows = marks.groupBy(F.floor(slot / part).alias("part")).agg(F.bitmap_construct_agg(slot % part).alias("bits")).collect()
    known = np.zeros((FILTER_BITS // part, BITMAP_BYTES), dtype=np.uint8)
    for row in rows:
        known[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return known.reshape(-1)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``_key, _n_hit, _items`` of every different text that shares a passage with the benchmark; ``_key`` as of :func:`text_key`."""
    spark = docs.sparkSession
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), as_bytes(F.col("text")).alias("item_text"))
    measured = named.withColumn("m", marks_of_items("item_text")).filter("m.n_words > 0")
    items = stored(measured.select("item", "item_text", "m.*", F.monotonically_increasing_id().alias("item_no")), "benchmark-items")
    marks = items.select("item_no", F.explode("marks").alias("mark"))
    short_sizes = [r["n_words"] for r in items.filter(F.col("n_words") < SPAN).select("n_words").distinct().collect()]
    known = spark.sparkContext.broadcast(known_marks(marks))

    @F.pandas_udf("array<long>")
    def marks_of_documents(texts: pd.Series) -> pd.Series:
        return pd.Series([document_marks(words_of(text)[1], short_sizes, known.value).view(np.int64) for text in texts], dtype=object)

    texts = docs.select(text_key(F.col("text")).alias("_key"), as_bytes(F.col("text")).alias("text"))
    marked = texts.withColumn("marks", marks_of_documents("text")).filter(F.size("marks") > 0)
    # Copies of a text are looked at once.
    marked = stored(marked.groupBy("_key").agg(F.first("text").alias("text"), F.first("marks").alias("marks")), "marked-texts")
    pairs = marked.select("_key", F.explode("marks").alias("mark")).join(marks, "mark").select("_key", "item_no").distinct()
    compared = marked.select("_key", "text").join(pairs, "_key").join(items.select("item_no", "item", "item_text"), "item_no")
    shared = compared.select("_key", "item", runs_of_pairs("text", "item_text").alias("runs")).filter(F.size("runs") > 0)
    found = shared.groupBy("_key").agg(
        covered_words(F.array_sort(F.flatten(F.collect_set("runs")))).alias("_n_hit"), F.array_sort(F.collect_set("item")).alias("_items")
    )
    return stored(found, "leaks")


def as_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def text_key(text: Column) -> Column:
    return F.md5(as_bytes(text))


def covered_words(runs: Column) -> Column:
    """Number of words in sorted runs; each adds the words after the end of what came before it."""
    return F.aggregate(
        runs,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, run: F.struct(
            F.greatest(seen["end"], run[1]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), run[1] - F.greatest(seen["end"], run[0]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a struct ``_leak`` of ``n_words``, ``n_hit`` (words inside a shared passage) and ``items`` to every document.

    A null text has no words and an item without words occurs nowhere. Repeated rows stay, and
    repeated items count once by id. Empty tables are fine: without a benchmark nothing is hit.
    """
    joined = docs.withColumn("_key", text_key(F.col("text"))).join(leaks(docs, benchmark), "_key", "left")
    leak = F.struct(
        count_words(as_bytes(F.col("text"))).alias("n_words"), F.coalesce("_n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
    )
    return joined.select(*[F.col(f"`{name}`") for name in docs.columns], leak.alias("_leak"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items these are."""
    found = contamination(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "_leak.n_words", "_leak.n_hit", F.size("_leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_leak.items", ","), 256).alias("items_sha256"), (F.col("_leak.n_hit") > 0).alias("contaminated"),
    )
