"""Topic models over the lyrics corpus: latent Dirichlet allocation in mini-batches.

Documents are dealt to a fixed number of batches by a hash of their id, and every pass reads
each batch, and so each document, exactly once. Within a batch the tasks infer their documents'
mixtures and add up how much of each term every topic explains; these sums, one row per term,
then move the topics. Only topics and sums, of the size of the pruned dictionary, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcast.session import work_path

N_TOPICS = 10
PASSES = 2
SEED = 13579
MIN_WEIGHT = 0.01

BATCHES = 8
# A batch's share in the topics falls from update to update: (1 + update) ** -DECAY.
DECAY = 0.5
# Inference for a document ends when its topic weights change by less on average, or after so many rounds.
LEAST_CHANGE = 0.001
MOST_ROUNDS = 100


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive numbers."""
    shifted = x + 6
    square = shifted**-2.0
    series = square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))
    return np.log(shifted) - 0.5 / shifted - series - sum(1 / (x + k) for k in range(6))


def mixture(terms: np.ndarray, weights: np.ndarray, topics: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of one document, not yet normalised, and how much of its terms each topic explains."""
    likely = topics[:, terms]
    found = np.full(len(topics), prior + weights.sum() / len(topics))
    for _ in range(MOST_ROUNDS):
        share = np.exp(digamma(found))
        scale = weights / np.maximum(share @ likely, 1e-100)
        before, found = found, prior + share * (likely @ scale)
        if np.abs(found - before).mean() < LEAST_CHANGE:
            break
    return found, share[:, None] * likely * scale


@dataclass(frozen=True)
class TopicModel:
    """``term_weights`` has a row per topic and a column per term id; ``documents_read`` counts reads while fitting."""

    term_weights: np.ndarray
    documents_read: int = 0

    def expected(self) -> np.ndarray:
        """How likely each topic is to bring forth each term, as inference uses it."""
        return np.exp(digamma(self.term_weights) - digamma(self.term_weights.sum(axis=1, keepdims=True)))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = pd.DataFrame({"term_id": range(self.term_weights.shape[1]), "weights": self.term_weights.T.tolist()})
        spark.createDataFrame(rows, "term_id int, weights array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TopicModel":
        rows = spark.read.parquet(path).toPandas().sort_values("term_id")
        return TopicModel(np.stack(rows["weights"], axis=1) if len(rows) else np.ones((N_TOPICS, 0)))


def term_lists(docs: DataFrame, weighted: DataFrame, weight: str) -> DataFrame:
    """``(doc_id, terms, weights)`` for every document; both lists are empty without a dictionary term."""
    entries = F.sort_array(F.collect_list(F.struct("term_id", F.col(weight).cast("double").alias("weight"))))
    lists = weighted.filter(F.col(weight) > 0).groupBy("doc_id").agg(entries.alias("_e"))
    return docs.select("doc_id").join(lists, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("_e.term_id"), F.array().cast("array<int>")).alias("terms"),
        F.coalesce(F.col("_e.weight"), F.array().cast("array<double>")).alias("weights"),
    )


def explained(docs: DataFrame, topics: np.ndarray, prior: float) -> tuple[np.ndarray, int]:
    """Over all documents, how much of each term every topic explains; and how many documents there are."""
    k = len(topics)
    names = [f"topic_{t}" for t in range(k)]

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, read = np.zeros_like(topics), 0
        for frame in frames:
            read += len(frame)
            for terms, weights in zip(frame["terms"], frame["weights"]):
                if len(terms):
                    total[:, terms] += mixture(terms, weights, topics, prior)[1]
        used = np.flatnonzero(total.any(axis=0))
        # The row with a negative id carries the number of documents.
        yield pd.DataFrame(np.vstack([total[:, used].T, np.full(k, float(read))]), columns=names).assign(term_id=[*used, -1])

    schema = ", ".join([*(f"{name} double" for name in names), "term_id int"])
    sums = docs.select("terms", "weights").mapInPandas(partial, schema).groupBy("term_id").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    of_terms, total = sums[sums["term_id"] >= 0], np.zeros_like(topics)
    total[:, of_terms["term_id"].to_numpy(dtype=int)] = of_terms[names].to_numpy().T
    return total, int(sums.loc[sums["term_id"] < 0, names[0]].sum())


def fit_topics(docs: DataFrame, n_terms: int, k: int = N_TOPICS, passes: int = PASSES, seed: int = SEED) -> TopicModel:
    """Fit ``k`` topics to ``(doc_id, terms, weights)`` in ``passes`` passes over all documents.

    Weights may be counts or fractions. Without documents the topics stay as they start, at random.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "topic_batches")
    batch = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BATCHES)).cast("int")
    # A file is read by one task, so each batch gets one for every core.
    dealt = docs.withColumn("batch", batch).repartition(spark.sparkContext.defaultParallelism, "doc_id")
    dealt.write.partitionBy("batch").parquet(path)
    dealt = spark.read.schema("doc_id string, terms array<int>, weights array<double>, batch int").parquet(path)
    n_docs, prior, read = dealt.count(), 1 / k, 0
    model = TopicModel(np.random.default_rng(seed).gamma(100.0, 0.01, (k, n_terms)))
    for update in range(passes * BATCHES):
        total, size = explained(dealt.filter(F.col("batch") == update % BATCHES), model.expected(), prior)
        if size:
            rate = (1 + update) ** -DECAY
            model = TopicModel((1 - rate) * model.term_weights + rate * (prior + n_docs / size * total))
            read += size
    return TopicModel(model.term_weights, read)


def describe_topics(model: TopicModel, pruned: DataFrame, n: int = 10) -> DataFrame:
    """``(topic, rank, term_id, term, weight)``: each topic's ``n`` heaviest terms, ties by term id."""
    shares = model.term_weights / model.term_weights.sum(axis=1, keepdims=True)
    rows = [
        (topic, rank, int(term), float(row[term]))
        for topic, row in enumerate(shares) for rank, term in enumerate(np.argsort(-row, kind="stable")[:n], 1)
    ]
    # A few terms per topic.
    top = pruned.sparkSession.createDataFrame(rows, "topic int, rank int, term_id int, weight double")
    return pruned.select("term_id", "term").join(F.broadcast(top), "term_id").select("topic", "rank", "term_id", "term", "weight")


def infer_topics(model: TopicModel, docs: DataFrame, min_weight: float = MIN_WEIGHT) -> DataFrame:
    """``(doc_id, topic, weight)`` mixtures of ``(doc_id, terms, weights)``; without known terms all topics weigh the same."""
    topics = model.expected()

    @F.pandas_udf("array<double>")
    def shares(terms: pd.Series, weights: pd.Series) -> pd.Series:
        found = (mixture(np.asarray(t, dtype=int), np.asarray(w, dtype=float), topics, 1 / len(topics))[0] for t, w in zip(terms, weights))
        return pd.Series([x / x.sum() for x in found])

    return (
        docs.select("doc_id", F.posexplode(shares("terms", "weights")).alias("topic", "weight"))
        .filter(F.col("weight") >= min_weight)
        .select("doc_id", F.col("topic").cast("int").alias("topic"), "weight")
    )


def rank_topics(doc_topics: DataFrame) -> DataFrame:
    """Order each document's topics by weight (ties by smaller topic), ranked from 1."""
    w = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("topic"))
    return doc_topics.select("doc_id", F.row_number().over(w).cast("int").alias("rank"), "topic", "weight")


def topic_features(songs: DataFrame, doc_topics: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """``topic_0 .. topic_{k-1}`` per song (its document is its song_id), 0.0 when absent."""
    spread = doc_topics.groupBy(F.col("doc_id").alias("song_id")).pivot("topic", list(range(k))).agg(F.first("weight"))
    joined = songs.select("song_id").distinct().join(spread, "song_id", "left")
    return joined.select(
        "song_id", *[F.coalesce(F.col(str(t)), F.lit(0.0)).alias(f"topic_{t}") for t in range(k)]
    )
