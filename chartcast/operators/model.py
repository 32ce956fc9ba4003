"""The peak-tier classifier: feature vectors, a reproducible split, the forest, metrics,
and turning predictions into the week's hit list and announcement."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, ImputerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcast.functions.tiers import N_TIERS
from chartcast.sources.schemas import AUDIO_COLUMNS

SEED = 13579
TRAIN_FRACTION = 0.8
HIT_TIERS = (0, 1, 2)
DEFAULT_HEADER = "One of these songs will rank in the Top 5 of next week's chart:"

# The 33 model inputs, in vector order.
FEATURE_COLUMNS = (
    ["weeks_on_chart", "explicit", "duration_ms", "popularity"]
    + AUDIO_COLUMNS
    + ["debut", "lyric_pos", "lyric_neu", "lyric_neg", "tweet_pos", "tweet_neu", "tweet_neg"]
    + [f"topic_{t}" for t in range(10)]
)
# Inputs known for a weekly candidate before text features, filled with training medians.
IMPUTED_COLUMNS = ["weeks_on_chart", "duration_ms", "popularity"] + AUDIO_COLUMNS + ["debut"]


def feature_array(cols: list[str] = FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_features(rows: DataFrame) -> DataFrame:
    """``(song_id, features, label)`` for rows whose 33 inputs are all present and tier known."""
    arr = feature_array()
    complete = F.forall(arr, lambda x: x.isNotNull())
    return rows.select("song_id", arr.alias("features"), F.col("label").cast("int").alias("label")).filter(
        complete & (F.col("label") >= 0)
    )


def split_train_test(rows: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """``(song_id, split)``: a hash of the key and seed decides, whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.col("song_id"), F.lit(seed)), F.lit(10_000))
    return rows.select(
        "song_id", F.when(bucket < int(fraction * 10_000), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def _labelled(rows: DataFrame) -> DataFrame:
    """Vectorised rows whose label carries seven nominal classes, whatever tiers are present."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": N_TIERS, "name": "label"}}
    return rows.select(
        "song_id",
        array_to_vector("features").alias("vec"),
        F.col("label").cast("double").alias("label", metadata=meta),
    )


def forest(seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="vec",
        labelCol="label",
        numTrees=25,
        maxDepth=10,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="auto",
        seed=seed,
    )


def train_tier_model(train_rows: DataFrame, seed: int = SEED) -> RandomForestClassificationModel:
    return forest(seed).fit(_labelled(train_rows))


def feature_importances(model: RandomForestClassificationModel, spark) -> DataFrame:
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURE_COLUMNS, values)), "feature string, importance double")


def predict_tiers(model: RandomForestClassificationModel, rows: DataFrame, hit_tiers=HIT_TIERS) -> DataFrame:
    """``(song_id, label, prediction, hit_score)``; the score sums the hit tiers' probabilities."""
    scored = model.transform(_labelled(rows))
    prob = vector_to_array("probability")
    hit = sum(F.get(prob, t) for t in hit_tiers)
    return scored.select(
        "song_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"), hit.alias("hit_score")
    )


def tier_metrics(scored: DataFrame, hit_tiers=HIT_TIERS) -> dict[str, float]:
    """Accuracy and exact areas under the ROC and precision-recall curves of ``hit_score``."""
    truth = scored.select(
        (F.col("label") == F.col("prediction")).cast("double").alias("correct"),
        F.col("label").isin(list(hit_tiers)).cast("double").alias("truth"),
        F.col("hit_score").cast("double").alias("hit_score"),
    )
    accuracy = truth.agg(F.avg("correct")).first()[0]
    ev = BinaryClassificationEvaluator(rawPredictionCol="hit_score", labelCol="truth", numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(truth)
    pr = ev.setMetricName("areaUnderPR").evaluate(truth)
    return {"accuracy": accuracy, "area_under_roc": roc, "area_under_pr": pr}


def fit_imputer(base: DataFrame) -> ImputerModel:
    """Training medians (rank error at most 0.001) of the inputs a candidate may lack."""
    cols = [F.col(c).cast("double").alias(c) for c in IMPUTED_COLUMNS]
    rows = base.filter(F.col("label").between(0, N_TIERS - 1)).select(*cols)
    imputer = Imputer(strategy="median", inputCols=IMPUTED_COLUMNS, outputCols=IMPUTED_COLUMNS, relativeError=0.001)
    return imputer.fit(rows)


def with_prediction(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Add the predicted tier to rows that hold all model inputs."""
    return model.transform(rows.withColumn("vec", array_to_vector(feature_array()))).withColumn("prediction", F.col("prediction").cast("int"))


def impute_candidates(imputer: ImputerModel, candidates: DataFrame, keep: Sequence[str] = ("track_id",)) -> DataFrame:
    """Candidates with each missing input replaced by its training median (explicit: false), beside the columns ``keep``."""
    typed = candidates.select(
        *keep,
        *[F.col(c).cast("double").alias(c) for c in IMPUTED_COLUMNS],
        F.coalesce(F.col("explicit"), F.lit(False)).alias("explicit"),
    )
    return imputer.transform(typed).select(*keep, *IMPUTED_COLUMNS, "explicit")


def select_hits(candidates: DataFrame, tiers=HIT_TIERS) -> DataFrame:
    """Candidates of every song that has a track predicted in ``tiers`` (each keeps its own prediction)."""
    hit_songs = candidates.filter(F.col("prediction").isin(list(tiers))).select("song_id").distinct()
    return candidates.join(hit_songs, "song_id", "left_semi").select(
        "track_id", "song_id", "song", "performer", "popularity", "prediction"
    )


def top_hits(hits: DataFrame, seen: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most popular hits (ties by first-seen order), numbered from 1."""
    ordered = hits.join(seen.select("track_id", "seen_order"), "track_id")
    top = ordered.orderBy(F.desc_nulls_last("popularity"), F.asc("seen_order")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("popularity"), F.asc("seen_order"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "track_id", "song", "performer", "popularity")


def announcement(header: str = DEFAULT_HEADER) -> Column:
    """Aggregate a week's hits to its message: header, blank line, one 'song by performer' line per hit."""
    line = F.concat("song", F.lit(" by "), "performer", F.lit("\n"))
    lines = F.sort_array(F.collect_list(F.struct("position", line.alias("line"))))
    return F.concat(F.lit(header + "\n\n"), F.array_join(F.transform(lines, lambda x: x["line"]), ""))


def render_announcement(top: DataFrame, week: dt.date, header: str = DEFAULT_HEADER) -> DataFrame:
    """One row: ``week`` and its message."""
    return top.agg(announcement(header).alias("message")).select(F.lit(week).alias("week"), "message")
