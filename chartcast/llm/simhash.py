"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in at most 4 of 64 bits agree in at least 3 of 7 blocks of bits,
so near ones meet in a bucket of fingerprints with the same 3 blocks. In a bucket, each
fingerprint's distances to fixed reference fingerprints (pivots) are tabulated: by the
triangle inequality two fingerprints are no closer than their largest difference in this
table, which discards most pairs; the others are compared bit by bit. A fingerprint that is
linked leaves the search, so a bucket yields fewer links than it has members, and a dense
group of near copies costs little more than its size.

Equal fingerprints are one from the start, so copies never meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.components import smallest_reachable
from chartcast.llm.tables import read, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 7
PIVOTS = np.random.default_rng(0).integers(2**64, size=24, dtype=np.uint64)
# Shingles whose bits are counted at a time.
CHUNK = 1_000_000


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; without words zero, below one shingle's length that of all words."""
    words = text.lower().split()  # on bytes, both treat ASCII characters only
    if not words:
        return 0
    count = min(shingle_words, len(words))
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    n = len(words) - count + 1
    hashes = np.fromiter(map(digest, map(b" ".join, zip(*(words[k : k + n] for k in range(count))))), "<u8", n)
    ones = sum(
        np.unpackbits(hashes[k : k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for k in range(0, n, CHUNK)
    )
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a long; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of blocks that fingerprints within ``max_bits`` must share at least once."""
    bounds = np.linspace(0, 64, BLOCKS + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]


def bucket_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, directly or through others."""
    table = np.bitwise_count(members[:, None] ^ PIVOTS).astype(np.int8)
    waiting = np.arange(len(members))
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            k = reached.pop()
            possible = np.abs(table[waiting] - table[k]).max(axis=1) <= max_bits
            near = np.zeros(len(waiting), dtype=bool)
            near[possible] = np.bitwise_count(members[waiting[possible]] ^ members[k]) <= max_bits
            for other in waiting[near]:
                yield int(members[k]), int(members[other])
                reached.append(int(other))
            waiting = waiting[~near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``print`` within ``max_bits`` of each other."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    masks = np.array(block_masks(max_bits), dtype=np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("_k")).select("_k.mask", "_k.key", "print")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            starts = bucket_starts(batch)
            yield within(batch[: starts[-1]], starts)
            rest = batch[starts[-1] :]  # its bucket may go on in the next batch
        if rest is not None:
            yield within(rest, np.array([0, len(rest)]))

    def bucket_starts(rows: pd.DataFrame) -> np.ndarray:
        mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
        return np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])

    def within(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        members = rows["print"].to_numpy().view(np.uint64)
        found = [
            link for a, b in zip(starts, starts[1:]) if b - a > 1 for link in bucket_links(members[a:b], max_bits)
        ]
        return pd.DataFrame(np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return keyed.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInPandas(links, "a long, b long")


def print_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every different ``print``: its ``root``, a fingerprint, and its ``component_id``, the smallest ``doc_id`` in it.

    ``root`` names the group also where ids are repeated or null.
    """
    known = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(known.select("print"), max_bits))
    linked = known.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return linked.join(named, "root").select("print", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``print`` and ``component_id``, the smallest doc_id that links of near fingerprints reach.

    Documents with a null id take part; they never name a component unless it holds no other id.
    Repeated rows stay. An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    return prints.join(print_groups(prints, max_bits), "print")


def row_bits(rows: DataFrame) -> DataFrame:
    """The numbers ``_row`` as bits: ``bits`` for each ``block`` of 32,768 numbers that has any."""
    placed = rows.select(F.bitmap_bucket_number("_row").alias("block"), F.bitmap_bit_position("_row").alias("place"))
    return placed.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def holds_row(row: Column) -> Column:
    """Whether the columns ``block`` and ``bits`` of :func:`row_bits` hold the number ``row``."""
    place = F.bitmap_bit_position(row).cast("int")
    byte = F.conv(F.hex(F.substr("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (F.bitmap_bucket_number(row) == F.col("block")) & (F.getbit(byte, place % 8) == 1)


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    A document with a null id stays only if its group holds no id. Of rows with the same id and
    fingerprint one stays. The documents are written once with a number for each row; the choice
    is made among numbers and fingerprints, without the texts. What it keeps is one bit for each
    row, so that Spark can send it to the texts instead of moving them.
    """
    numbered = docs.select("*", F.monotonically_increasing_id().alias("_row"), fingerprint(F.col("text"), shingle_words).alias("_print"))
    numbered = stored(numbered, "fingerprinted-documents")
    prints = numbered.select("doc_id", F.col("_print").alias("print"), "_row")
    order = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "print", "_row")
    firsts = prints.groupBy("print").agg(F.min(order).alias("first")).join(print_groups(prints, max_bits), "print")
    kept = row_bits(firsts.groupBy("root").agg(F.min("first").alias("first")).select("first._row"))
    return numbered.join(stored(kept, "kept-rows"), holds_row(F.col("_row")), "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
