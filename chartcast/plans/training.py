"""Build the training set, fit the topic model and the forest, and save them as one bundle.

Stages that several later steps reuse (the scored songs, the processed corpus) are
stored as compressed tables in the shared checkpoint folder: this cuts long lineages and
lets a job that loses executors resume from the last stored stage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import ImputerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.operators import corpus as corpus_ops
from chartcast.operators import model as model_ops
from chartcast.operators import topics as topic_ops
from chartcast.operators.charts import CREDIT_KEY, SONG_KEY, filter_chart_weeks
from chartcast.operators.topics import TopicModel
from chartcast.plans.charts import song_features_base
from chartcast.plans.lyrics import song_lyrics
from chartcast.plans.text import (
    lyric_shares_of,
    posts_of,
    remaining_posts_of,
    scored_songs_of,
    topic_corpus_of,
    tweet_shares_of,
)
from chartcast.session import exists, materialise, stored, work_path
from chartcast.sources.schemas import AUDIO_COLUMNS
from chartcast.sources.tables import Tables

# Published versions of a bundle; the highest number is in use.
RELEASE = "number long, version string"


@dataclass
class CorpusStages:
    corpus: DataFrame
    tokens: DataFrame
    vocabulary: DataFrame
    terms: DataFrame
    frequent: DataFrame
    kept_terms: DataFrame
    processed: DataFrame
    dictionary: DataFrame
    n_docs: int
    pruned: DataFrame


@dataclass
class TrainingStages:
    base: DataFrame
    lyric_shares: DataFrame
    tweet_shares: DataFrame
    kept: DataFrame
    corpus: CorpusStages


def corpus_stages(corpus: DataFrame, stopwords: DataFrame, rules: DataFrame) -> CorpusStages:
    tokens = stored(corpus_ops.tokenize_documents(corpus, stopwords))
    # Stored word lists have a known size, so that small ones are sent to the tokens and not the other way round.
    vocabulary = stored(corpus_ops.normalize_vocabulary(tokens, rules))
    terms = corpus_ops.with_terms(tokens, vocabulary)
    frequent = stored(corpus_ops.frequent_terms(terms))
    kept_terms = corpus_ops.remove_frequent_terms(terms, frequent)
    processed = stored(corpus_ops.preprocess(corpus, kept_terms))
    dictionary = corpus_ops.build_dictionary(processed)
    n_docs = processed.count()
    pruned = stored(corpus_ops.prune_dictionary(dictionary, n_docs))
    return CorpusStages(corpus, tokens, vocabulary, terms, frequent, kept_terms, processed, dictionary, n_docs, pruned)


def shares_of(spark: SparkSession, root: str, base: DataFrame, lyrics_by_song: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lyric shares that total more than zero, and the tweet shares of the same songs.

    Songs without usable lyrics are left out of the training set, so their posts are not searched for.
    """
    t = Tables(spark, root)
    shares = lyric_shares_of(lyrics_by_song, t.sentiment_lexicon, t.language_samples)
    lyric_shares = stored(shares.filter("lyric_pos + lyric_neu + lyric_neg > 0"))
    songs = stored(base.select("song_id", "song", "performer", "week").join(lyric_shares, "song_id", "left_semi"))
    remaining = remaining_posts_of(songs, posts_of(spark, root), t.language_samples)
    return lyric_shares, tweet_shares_of(songs, remaining, t.sentiment_lexicon)


def training_stages(spark: SparkSession, root: str) -> TrainingStages:
    t = Tables(spark, root)
    base = stored(song_features_base(spark, root))
    lyrics_by_song = stored(song_lyrics(spark, root).join(base, "song_id", "left_semi"))
    lyric_shares, tweet_shares = shares_of(spark, root, base, lyrics_by_song)
    kept = stored(scored_songs_of(base, lyric_shares, tweet_shares))
    corpus = topic_corpus_of(kept, base, lyrics_by_song)
    return TrainingStages(base, lyric_shares, tweet_shares, kept, corpus_stages(corpus, t.stopwords, t.word_rules))


def training_rows(stages: TrainingStages, doc_topics: DataFrame) -> DataFrame:
    """One row per kept song: the 33 named inputs and the tier label."""
    topics = topic_ops.topic_features(stages.kept, doc_topics)
    base_cols = [c for c in model_ops.FEATURE_COLUMNS if c not in ("lyric_pos", "lyric_neu", "lyric_neg", "tweet_pos", "tweet_neu", "tweet_neg") and not c.startswith("topic_")]
    return (
        stages.kept.join(stages.base.select("song_id", "song", *base_cols, "label"), ["song_id", "song"])
        .join(topics, "song_id")
        .select("song_id", "song", *model_ops.FEATURE_COLUMNS, "label")
        .dropna(subset=[*model_ops.FEATURE_COLUMNS, "label"])
    )


@dataclass
class Bundle:
    """Everything scoring needs, fitted once and saved together."""

    frequent: DataFrame
    pruned: DataFrame
    topics: TopicModel
    imputer: ImputerModel
    forest: RandomForestClassificationModel
    path: str

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        """The bundle that was published last at ``path``."""
        latest = spark.read.schema(RELEASE).parquet(f"{path}/releases").orderBy(F.desc("number"), F.desc("version")).first()
        saved = f"{path}/{latest['version']}"
        return Bundle(
            spark.read.parquet(f"{saved}/frequent_terms"),
            spark.read.parquet(f"{saved}/dictionary"),
            TopicModel.load(spark, f"{saved}/topics"),
            ImputerModel.load(f"{saved}/imputer"),
            RandomForestClassificationModel.load(f"{saved}/forest"),
            path,
        )

    def save(self) -> None:
        """Write all parts to a folder of their own, then publish it by one row.

        Until that row is there, ``load`` gives the bundle published before, so a save that
        stops halfway changes nothing. Earlier versions stay.
        """
        spark, releases = self.frequent.sparkSession, f"{self.path}/releases"
        version = f"version-{uuid.uuid4().hex[:12]}"
        saved = f"{self.path}/{version}"
        self.frequent.write.parquet(f"{saved}/frequent_terms")
        self.pruned.write.parquet(f"{saved}/dictionary")
        self.topics.save(spark, f"{saved}/topics")
        self.imputer.save(f"{saved}/imputer")
        self.forest.save(f"{saved}/forest")
        earlier = spark.read.schema(RELEASE).parquet(releases).count() if exists(spark, releases) else 0
        spark.createDataFrame([(earlier + 1, version)], RELEASE).coalesce(1).write.mode("append").parquet(releases)


def counted_terms(processed: DataFrame, pruned: DataFrame) -> DataFrame:
    """Every document's dictionary terms with their counts, as the topic model reads them."""
    return topic_ops.term_lists(processed, corpus_ops.bag_of_words(processed, pruned), "tf")


def fit_topic_model(stages: CorpusStages) -> TopicModel:
    """Fit topics to the documents' TF-IDF weights."""
    weights = corpus_ops.tfidf_weights(corpus_ops.bag_of_words(stages.processed, stages.pruned), stages.pruned, stages.n_docs)
    return topic_ops.fit_topics(topic_ops.term_lists(stages.processed, weights, "weight"), stages.pruned.count())


def train_bundle(
    spark: SparkSession, stages: TrainingStages, topics: TopicModel, rows: DataFrame, path: str
) -> tuple[Bundle, DataFrame, DataFrame]:
    """Fit the forest to the training part of ``rows`` (see ``training_rows``), save the bundle, return it with both parts."""
    assembled = materialise(model_ops.assemble_features(rows))
    split = model_ops.split_train_test(assembled)
    train, test = (assembled.join(split.filter(F.col("split") == name), "song_id") for name in ("train", "test"))
    forest = model_ops.train_tier_model(train)
    bundle = Bundle(stages.corpus.frequent, stages.corpus.pruned, topics, model_ops.fit_imputer(stages.base), forest, path)
    bundle.save()
    return bundle, train, test


def train_and_evaluate_job(spark: SparkSession, root: str, bundle_path: str | None = None) -> tuple[DataFrame, Bundle]:
    """Build the training set, fit topics and the forest, evaluate on held-out songs, save the bundle."""
    stages = training_stages(spark, root)
    topics = fit_topic_model(stages.corpus)
    rows = training_rows(stages, topic_ops.infer_topics(topics, counted_terms(stages.corpus.processed, stages.corpus.pruned)))
    bundle, train, test = train_bundle(spark, stages, topics, rows, bundle_path or work_path(spark, "model_bundle"))
    metrics = model_ops.tier_metrics(model_ops.predict_tiers(bundle.forest, test))
    report = spark.createDataFrame(
        [(train.count(), test.count(), metrics["accuracy"], metrics["area_under_pr"], metrics["area_under_roc"])],
        "n_train bigint, n_test bigint, accuracy double, area_under_pr double, area_under_roc double",
    )
    return report, bundle


_BUNDLES: dict[str, str] = {}


def trained_bundle(spark: SparkSession, root: str) -> Bundle:
    """The bundle trained on ``root`` in this session, training it on first use."""
    path = _BUNDLES.get(root)
    if path is None or not exists(spark, f"{path}/releases"):
        _, bundle = train_and_evaluate_job(spark, root)
        _BUNDLES[root] = bundle.path
        return bundle
    return Bundle.load(spark, path)


# --- registered reports ------------------------------------------------------------------------


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    stages = training_stages(spark, root)
    counts = counted_terms(stages.corpus.processed, stages.corpus.pruned)
    return training_rows(stages, topic_ops.infer_topics(fit_topic_model(stages.corpus), counts))


FUNNEL_STEPS = ["charted", "audio", "debut", "lyrics", "lyric_sentiment", "duration", "tweet_sentiment", "tier"]


def training_set_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many songs each step on the way to the training set keeps and loses."""
    t = Tables(spark, root)
    base = stored(song_features_base(spark, root))
    texts = stored(song_lyrics(spark, root).filter("lyrics is not null").join(base, "song_id", "left_semi"))
    lyric_shares, tweet_shares = shares_of(spark, root, base, texts)

    charted = filter_chart_weeks(t.chart_entries).select(*CREDIT_KEY).distinct()
    with_audio = charted.join(t.audio_features, CREDIT_KEY, "left_semi").select(*SONG_KEY).distinct()
    songs = (
        charted.select(*SONG_KEY).distinct()
        .join(with_audio.withColumn("audio", F.lit(True)), SONG_KEY, "left")
        .join(base.select(*SONG_KEY, "duration_ms", "label", F.lit(True).alias("debut")), SONG_KEY, "left")
        .join(texts.select("song_id", F.lit(True).alias("lyrics")), "song_id", "left")
        .join(lyric_shares, "song_id", "left").join(tweet_shares, "song_id", "left")
    )
    met = {
        "charted": F.lit(True), "audio": F.col("audio"), "debut": F.col("debut"), "lyrics": F.col("lyrics"),
        "lyric_sentiment": F.expr("lyric_pos + lyric_neu + lyric_neg > 0"), "duration": F.col("duration_ms").isNotNull(),
        "tweet_sentiment": F.expr("tweet_pos + tweet_neu + tweet_neg > 0"), "tier": F.expr("label between 0 and 6"),
    }
    missed = F.array_position(F.array(*[F.coalesce(met[name], F.lit(False)) for name in FUNNEL_STEPS]), False)
    reached = songs.select(F.when(missed == 0, len(FUNNEL_STEPS)).otherwise(missed - 1).alias("reached"))
    left = [F.count_if(F.col("reached") > step) for step in range(len(FUNNEL_STEPS))]
    rows = reached.agg(F.array(*left).alias("left")).select("left", F.posexplode("left").alias("at", "n_songs"))
    names = F.array(*[F.lit(name) for name in FUNNEL_STEPS])
    before = F.coalesce(F.get("left", F.col("at") - 1), F.col("n_songs"))
    return rows.select((F.col("at") + 1).alias("step"), F.get(names, F.col("at")).alias("stage"), "n_songs", (before - F.col("n_songs")).alias("n_lost"))


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    report, bundle = train_and_evaluate_job(spark, root)
    _BUNDLES[root] = bundle.path
    return report


# The model's inputs by the source of data that they come from.
FEATURE_GROUPS = {
    "chart": ["weeks_on_chart", "debut"],
    "track": ["explicit", "duration_ms", "popularity"],
    "audio": AUDIO_COLUMNS,
    "lyric_sentiment": ["lyric_pos", "lyric_neu", "lyric_neg"],
    "tweet_sentiment": ["tweet_pos", "tweet_neu", "tweet_neg"],
    "topics": [f"topic_{t}" for t in range(topic_ops.N_TOPICS)],
}


def without_groups(assembled: DataFrame) -> DataFrame:
    """Train and test the tier model with all features, then without each group; always on the same songs."""
    rows = materialise(assembled.join(model_ops.split_train_test(assembled), "song_id"))
    results = []
    for left_out, names in {"none": [], **FEATURE_GROUPS}.items():
        used = [k for k, name in enumerate(model_ops.FEATURE_COLUMNS) if name not in names]
        narrowed = rows.withColumn("features", F.array(*[F.col("features")[k] for k in used]))
        forest = model_ops.train_tier_model(narrowed.filter("split = 'train'"))
        metrics = model_ops.tier_metrics(model_ops.predict_tiers(forest, narrowed.filter("split = 'test'")))
        results.append((left_out, len(used), metrics["accuracy"], metrics["area_under_roc"]))
    lost = [(*result, results[0][2] - result[2]) for result in results]
    return assembled.sparkSession.createDataFrame(lost, "left_out string, n_features int, accuracy double, area_under_roc double, accuracy_lost double")


def compare_feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """What each source of data adds to the tier model."""
    return without_groups(model_ops.assemble_features(build_training_set(spark, root)))


def _corpus(spark: SparkSession, root: str) -> CorpusStages:
    return training_stages(spark, root).corpus


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).tokens


def normalize_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).vocabulary


def frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).frequent


def remove_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).kept_terms


def preprocess_lyrics(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).processed


def build_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).dictionary


def prune_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return _corpus(spark, root).pruned


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return _corpus(spark, root).pruned.orderBy("term_id").limit(n).select("term_id", "term", "df")


def bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return corpus_ops.bag_of_words(c.processed, c.pruned)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return corpus_ops.tfidf_weights(corpus_ops.bag_of_words(c.processed, c.pruned), c.pruned, c.n_docs)


def _top_terms(model, pruned: DataFrame) -> DataFrame:
    return topic_ops.describe_topics(model, pruned, 10).select("topic", "rank", "term", "weight")


def fit_topics_counts(spark: SparkSession, root: str) -> DataFrame:
    c = _corpus(spark, root)
    return _top_terms(topic_ops.fit_topics(counted_terms(c.processed, c.pruned), c.pruned.count()), c.pruned)


def fit_topics_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Fit the feature topic model on TF-IDF weights and save it with the dictionary and frequent terms."""
    c = _corpus(spark, root)
    path = work_path(spark, "topic_bundle")
    fit_topic_model(c).save(spark, f"{path}/topics")
    c.pruned.write.mode("overwrite").parquet(f"{path}/dictionary")
    c.frequent.write.mode("overwrite").parquet(f"{path}/frequent_terms")
    return _top_terms(TopicModel.load(spark, f"{path}/topics"), spark.read.parquet(f"{path}/dictionary"))


def describe_topics(spark: SparkSession, root: str) -> DataFrame:
    bundle = trained_bundle(spark, root)
    return topic_ops.describe_topics(bundle.topics, bundle.pruned, 10)


def infer_topics(spark: SparkSession, root: str) -> DataFrame:
    bundle = trained_bundle(spark, root)
    return topic_ops.infer_topics(bundle.topics, counted_terms(_corpus(spark, root).processed, bundle.pruned))
