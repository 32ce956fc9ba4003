"""Hard negatives for contrastive training, found through one-bit codes of rotated vectors.

A vector is rotated and only the signs are kept: one bit per dimension. Stored beside the
code is how well it is aligned with the vector, so that the vector is the code times this
alignment plus a rest. The rest is rotated and coded again, a few times over, until it is
short. The inner product with an anchor is then estimated from bit counts alone, and by the
Cauchy-Schwarz inequality it is off by no more than the length of the last rest times that
of the anchor. This interval holds always, not just probably, so a vector whose interval
rules it out is never a loss. What remains is scored with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcast.llm.tables import stored
from chartcast.llm.vectors import dimensions, is_finite, matrix, scaled
from chartcast.operators.common import top_n_per_group

LEVELS = 6
QUERY_BITS = 10
# Vectors and anchors that one task compares at a time.
BLOCK_ROWS = 8192
CODED = "vec_id long, label long, entries array<long>, codes array<long>, aligned array<double>, rest double"


@lru_cache(maxsize=2)
def rotations(width: int) -> np.ndarray:
    """One random rotation per level, the same in every process."""
    random = np.random.default_rng(width)
    return np.stack([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(LEVELS)])


def bit_words(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of 0 and 1 into 64-bit words."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits.astype(np.uint8), [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words and alignments of each level, and the length of what they leave."""
    rest, words, aligned = vectors.astype(np.float64), [], []
    for rotation in rotations(vectors.shape[1]):
        turned = rest @ rotation
        signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(vectors.shape[1])
        aligned.append((turned * signs).sum(axis=1))
        words.append(bit_words(turned >= 0))
        rest = (turned - aligned[-1][:, None] * signs) @ rotation.T
    return np.stack(words, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


def coded_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Each usable vector once, as whole numbers, with its codes."""
    usable = df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    width = dimensions(usable, "embedding")
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("_row")
    )

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = matrix(frame["entries"], width)
            if (np.linalg.norm(vectors.astype(np.float64), axis=1) >= 2.0**31).any():
                raise OverflowError("a vector is too long for scores of 64 bits; use a smaller scale")
            words, aligned, rest = encode(vectors)
            codes = words.reshape(len(frame), -1).view(np.int64)
            yield frame.assign(entries=list(vectors), codes=list(codes), aligned=list(aligned), rest=rest)

    numbers = single.select("vec_id", "_row.label", scaled(F.col("_row.embedding"), scale).alias("entries"))
    return stored(numbers.mapInPandas(code, CODED), "coded-vectors")


class Block:
    """Coded vectors that anchors are compared with."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.labels = frame["vec_id"].to_numpy(), frame["label"].to_numpy()
        self.entries = np.stack(frame["entries"])
        self.aligned, self.rest = np.stack(frame["aligned"], axis=1), frame["rest"].to_numpy()
        words = np.stack(frame["codes"]).view(np.uint64).reshape(len(frame), LEVELS, -1)
        self.codes = np.ascontiguousarray(words.transpose(1, 2, 0))  # level, word, vector
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products with ``anchor``."""
        width = len(anchor)
        turned = anchor.astype(np.float64) @ rotations(width)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - low) / step).astype(np.int64)
        lost = np.linalg.norm(turned - (low + step * levels), axis=1)
        weighted = np.zeros(self.ones.shape, dtype=np.int64)
        for bit in range(QUERY_BITS):
            plane = bit_words(levels >> bit & 1)
            weighted += np.bitwise_count(self.codes & plane[:, :, None]).sum(axis=1, dtype=np.int64) << bit
        products = low * (2 * self.ones - width) + step * (2 * weighted - levels.sum(axis=1, keepdims=True))
        estimate = (products * self.aligned).sum(axis=0) / np.sqrt(width)
        length = np.linalg.norm(anchor)
        rounding = 1e-9 * length * (self.aligned.sum(axis=0) + self.rest) + 1e-6
        error = self.rest * length + lost @ self.aligned + rounding
        return estimate - error, estimate + error

    def best(self, chosen: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` highest of the ``chosen`` vectors, smaller ids first among equals."""
        return np.lexsort((self.ids[chosen], -scores))[:n]


def reaching(low: np.ndarray, high: np.ndarray, rivals: np.ndarray, n: int) -> np.ndarray:
    """Which vectors may be among the ``n`` highest, given ``rivals`` that surely count."""
    bounds = low[rivals]
    return high >= (np.partition(bounds, -n)[-n] if len(bounds) >= n else -np.inf)


def by_blocks(coded: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """Run ``compare(block, anchors)`` for every block of vectors and every block of anchors.

    Both kinds of blocks have a bounded size, whatever the size of the tables.
    """
    blocks = lambda df: F.lit(max(1, -(-df.count() // BLOCK_ROWS)))
    rows, askers = blocks(coded), blocks(anchors)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = coded.withColumn("_rows", deal(rows)).withColumn("_askers", every(askers))
    # Renaming gives the columns identities of their own, as both sides may stem from one table.
    right = anchors.toDF(*anchors.columns).withColumn("_askers", deal(askers)).withColumn("_rows", every(rows))

    def run(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = compare(Block(vectors), asking) if len(vectors) and len(asking) else []
        return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    keys = ["_rows", "_askers"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def nearest_of_label(coded: DataFrame, anchors: DataFrame, n: int) -> DataFrame:
    """Each anchor's ``n`` highest-scored other vectors of its own label."""

    def compare(block: Block, asking: pd.DataFrame) -> list[tuple]:
        found = []
        for asker in asking.itertuples():
            low, high = block.intervals(asker.entries)
            same = (block.labels == asker.label) & (block.ids != asker.vec_id)
            chosen = np.flatnonzero(same & reaching(low, high, same, n))
            scores = block.entries[chosen] @ asker.entries
            found += [(asker.vec_id, block.ids[chosen[k]], scores[k]) for k in block.best(chosen, scores, n)]
        return found

    local = by_blocks(coded, anchors, compare, "anchor_id long, positive_id long, positive_score long")
    return top_n_per_group(local, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], n).drop("rank")


def hard_negatives(
    df: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the hardest vectors of other labels.

    ``df`` has ``vec_id``, ``label`` and ``embedding``. Anchors are the vectors whose id is
    divisible by ``every``; positives are those of the same label with the highest scores. A
    negative scores at most as high as the positive, and at least ``least_percent`` of it.
    Scores are inner products of ``floor(scale * entry)``; ties go to the smaller id.

    Rows without id or label, and vectors that are null or hold a null or infinite entry or
    NaN, take no part. Rows that repeat an id count once, with the smallest label and vector.
    Shorter vectors count as if zeros followed. An empty table gives an empty result.
    """
    coded = coded_vectors(df, scale)
    anchors = coded.filter(F.col("vec_id") % every == 0).select("vec_id", "label", "entries")
    found = stored(nearest_of_label(coded, anchors, positives), "positives")
    listed = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")
    )
    paired = anchors.join(listed, "vec_id").select(
        "vec_id", "label", "entries", F.col("positives.positive_id").alias("positives"), F.col("positives.positive_score").alias("limits")
    )

    def compare(block: Block, asking: pd.DataFrame) -> list[tuple]:
        rows = []
        for asker in asking.itertuples():
            low, high = block.intervals(asker.entries)
            other = block.labels != asker.label
            for positive, limit in zip(asker.positives, asker.limits):
                least, limit = least_percent * int(limit), int(limit)
                within = other & (100 * low >= least) & (high <= limit)
                maybe = other & (100 * high >= least) & (low <= limit)
                chosen = np.flatnonzero(maybe & reaching(low, high, within, negatives))
                scores = block.entries[chosen] @ asker.entries
                fits = (100 * scores >= least) & (scores <= limit)
                chosen, scores = chosen[fits], scores[fits]
                rows += [
                    (asker.vec_id, positive, block.ids[chosen[k]], limit, scores[k]) for k in block.best(chosen, scores, negatives)
                ]
        return rows

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    order = [F.desc("negative_score"), F.asc("negative_id")]
    ranked = top_n_per_group(by_blocks(coded, paired, compare, schema), ["anchor_id", "positive_id"], order, negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
