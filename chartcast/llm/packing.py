"""Packing documents into token sequences of fixed capacity by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. If a gap remains, its
shortest piece gives way to the two waiting pieces that fill the widened gap best.

Only the lengths of pieces matter for the plan, and there are no more lengths than the
capacity. So Spark counts the pieces of each length, the plan is made from these counts
alone (a pattern of lengths, and how often to use it), and every piece then finds its own
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.llm.tables import read, stored
from chartcast.llm.token_ids import default_tokenizer, token_ids

CAPACITY = 1024
END_OF_TEXT = 2
# Pieces that one window numbers at a time; a commoner length is dealt to several windows.
ROWS_PER_WINDOW = 100_000

PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
]))
PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> Column:
    """Array of a text's pieces: its token ids and ``end_id``, cut into full pieces after a first, shorter one."""

    def cut(ids: np.ndarray) -> list[tuple]:
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        return [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        end = np.array([end_id], dtype="<u4")
        return pd.Series([
            [dict(zip(("piece", "start", "length", "ids_crc32"), piece)) for piece in cut(np.concatenate([ids, end]))]
            for ids in token_ids(texts.tolist(), tokenizer_path)
        ])

    return pieces(F.coalesce(text, F.lit("")))


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(times, {length: pieces})`` that together use up ``counts`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    lengths, patterns = sorted(left), []
    while lengths:
        used, gap = {}, capacity
        at = len(lengths)
        while at := bisect_right(lengths, gap, 0, at):
            length = lengths[at := at - 1]
            used[length] = min(left[length], gap // length)
            gap -= used[length] * length
        if gap and sum(used.values()) > 1:
            swap_smallest(used, left, lengths, gap)
        times = min(left[length] // n for length, n in used.items())
        patterns.append((times, used))
        for length, n in used.items():
            left[length] -= times * n
        lengths = [length for length in lengths if left[length]]
    return patterns


def swap_smallest(used: dict[int, int], left: dict[int, int], lengths: list[int], gap: int) -> None:
    """Replace the smallest piece of a sequence by the two waiting ones that leave the smallest gap, if any do better."""
    smallest = min(used)
    spare = lambda length: left[length] - used.get(length, 0)
    room, best, pair = gap + smallest, smallest, None
    low, high = 0, len(lengths) - 1
    while low <= high and best < room:
        a, b = lengths[low], lengths[high]
        if a + b > room or not spare(b):
            high -= 1
        elif not spare(a):
            low += 1
        elif low == high and spare(a) < 2:
            break
        else:
            if a + b > best:
                best, pair = a + b, (a, b)
            low += 1
    if pair:
        used[smallest] -= 1
        for length in pair:
            used[length] = used.get(length, 0) + 1
        if not used[smallest]:
            del used[smallest]


def places(patterns: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """For each length and run of its pieces: the first piece's number, its sequence, its offset, pieces a sequence."""
    rows, next_number, sequence = [], {}, 0
    for times, used in patterns:
        offset = 0
        for length, n in used.items():
            first = next_number.get(length, 0)
            rows.append((length, first, sequence, offset, n))
            next_number[length] = first + times * n
            offset += length * n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "n"]).sort_values(["length", "first"])


def place_of(length: Column, number: Column, plan: pd.DataFrame) -> Column:
    """Sequence and offset of the piece with this ``number`` among those of its length."""
    runs = {int(k): g[["first", "sequence", "offset", "n"]].to_numpy(np.int64) for k, g in plan.groupby("length")}

    @F.pandas_udf(PLACE)
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), dtype=np.int64)
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        for k in np.unique(lengths):
            here = np.flatnonzero(lengths == k)
            first, sequence, offset, n = runs[int(k)][np.searchsorted(runs[int(k)][:, 0], numbers[here], "right") - 1].T
            since = numbers[here] - first
            out[here, 0], out[here, 1] = sequence + since // n, offset + since % n * k
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return place(length, number)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read more than once and should be a stored table. An empty one gives an empty result.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = places(best_two_fit(counts, capacity))
    parts = max([1, *(-(-n // ROWS_PER_WINDOW) for n in counts.values())])
    part = F.pmod(F.xxhash64(*pieces.columns), F.lit(parts))
    dealt = pieces.withColumn("_part", part)
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(*pieces.columns)
    numbered = dealt.withColumn("_number", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
    placed = numbered.withColumn("_place", place_of(F.col("length"), F.col("_number") + F.col("_before"), plan))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize whole documents and place every piece of them; one row per piece.

    A null text is an empty one, whose only token ends it. Repeated rows are packed as often as they occur.
    """
    pieces = docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_path)).alias("_p")).select("doc_id", "_p.*")
    return pack(stored(pieces, "token-pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, root, "documents"), default_tokenizer())
