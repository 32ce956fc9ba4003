"""Lexicon sentiment of lyric lines and posts, and per-song sentiment shares.

A unit (a lyric line or a post) is split into word tokens. Each token that is a
lexicon word contributes its valence; a booster just before it moves the valence
further from zero, each negator among the three tokens before it multiplies it by
-0.74, and in a unit containing 'but' valences before the first 'but' are halved and
those after it are multiplied by 1.5. The sum ``s`` becomes ``s / sqrt(s^2 + 15)``.

Tokens are exploded inside their partition together with their three predecessors, which
are looked up in the lexicon like the tokens themselves, and summed per unit with map-side
partial aggregation: the shuffle carries one partial sum per unit, never the tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcast.functions.text import word_tokens
from chartcast.operators.common import first_per_group

NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
NORMALISATION_ALPHA = 15.0
CONTRAST_WORD = "but"


def normalise_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lower-cased lexicon tokens; where two rows then clash, the one already lower-case wins."""
    keyed = lexicon.withColumn("lower_token", F.lower("token"))
    best = first_per_group(
        keyed, ["lower_token"], [(F.col("token") == F.col("lower_token")).desc(), F.asc("token")]
    )
    return best.select(F.col("lower_token").alias("token"), "kind", "valence_milli")


def score_units(units: DataFrame, lexicon: DataFrame, id_cols: list[str], text_col: str) -> DataFrame:
    """Compound score in [-1, 1] of every unit, rounded to four places (0 without lexicon words)."""
    lex = normalise_lexicon(lexicon)
    value = F.coalesce("valence_milli", F.lit(0)) / F.lit(1000.0)

    def listed(kind: str, key: str, name: str) -> DataFrame:
        return lex.filter(F.col("kind") == kind).select(F.col("token").alias(key), value.alias(name))

    toks = units.select(*id_cols, word_tokens(F.col(text_col)).alias("toks"))
    toks = toks.withColumn("but_at", F.array_position("toks", F.lit(CONTRAST_WORD)) - 1)
    # A unit without tokens keeps one row, so that it gets a score too.
    exploded = toks.select(*id_cols, "toks", "but_at", F.posexplode_outer("toks").alias("pos", "token"))
    found = exploded.join(listed("word", "token", "base"), "token", "left").select(
        *id_cols, "pos", "but_at", "base",
        # Only lexicon words need their predecessors.
        *[F.when(F.col("base").isNotNull(), F.get("toks", F.col("pos") - k)).alias(f"prev{k}") for k in (1, 2, 3)],
    )
    found = found.join(listed("booster", "prev1", "boost"), "prev1", "left")
    for k in (1, 2, 3):
        found = found.join(listed("negator", f"prev{k}", f"neg{k}"), f"prev{k}", "left")
    boosted = F.col("base") + F.signum("base") * F.coalesce("boost", F.lit(0.0))
    n_neg = sum((F.col(f"neg{k}").isNotNull().cast("int") for k in (2, 3)), F.col("neg1").isNotNull().cast("int"))
    contrast = (
        F.when(F.col("but_at") < 0, F.lit(1.0))
        .when(F.col("pos") < F.col("but_at"), F.lit(BEFORE_BUT))
        .when(F.col("pos") > F.col("but_at"), F.lit(AFTER_BUT))
        .otherwise(F.lit(1.0))
    )
    contribution = F.coalesce(boosted * F.pow(F.lit(NEGATION_FACTOR), n_neg) * contrast, F.lit(0.0))
    sums = found.groupBy(*id_cols).agg(F.sum(contribution).alias("s"))
    compound = F.round(F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(NORMALISATION_ALPHA)), 4)
    return sums.select(*id_cols, compound.alias("compound"))


def sentiment_bucket(compound: Column) -> Column:
    """'positive' at 0.5 or more, 'negative' at -0.5 or less, otherwise 'neutral'."""
    return (
        F.when(compound >= 0.5, F.lit("positive")).when(compound <= -0.5, F.lit("negative")).otherwise(F.lit("neutral"))
    )


def bucket_shares(scored: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per ``key``: the percentage of units in each bucket (they total 100) and the count."""
    b = sentiment_bucket(F.col("compound"))
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_units"),
        (F.count_if(b == "positive") * 100.0 / F.count(F.lit(1))).alias(f"{prefix}_pos"),
        (F.count_if(b == "neutral") * 100.0 / F.count(F.lit(1))).alias(f"{prefix}_neu"),
        (F.count_if(b == "negative") * 100.0 / F.count(F.lit(1))).alias(f"{prefix}_neg"),
    )
