"""Quality rules for documents: fixed base rules, then robust multivariate outliers.

Each document becomes a short vector of transformed text statistics. For every language and
source, the minimum-covariance-determinant method estimates the centre and the covariance of
ordinary documents: from several starts, it refits both to the half of the documents that lie
nearest until the determinant of the covariance stops falling, and keeps the smallest, so that
junk cannot distort them unless it is the larger part. The estimates of a source are then
drawn towards those of its whole language, the more the fewer documents it has. A document
whose Mahalanobis distance from the centre is too large is rejected.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.tables import SPACE, SPACES, let, read, stored

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Share of a group's documents that its estimates are fitted to, and what the covariance of that half is
# multiplied by to be that of all, if five values are distributed normally.
CORE_SHARE = 0.5
CORE_FACTOR = 1.912
# The fit starts from these quantiles of every statistic, as junk may lie on either side.
STARTS = [0.25, 0.5, 0.75]
# Refitting ends when the logarithm of the determinant falls by less.
MIN_FALL = 0.001
# A source with this many documents and its language count alike in the source's estimates.
LANGUAGE_WEIGHT = 200
# A distance beyond this is an outlier: ordinary vectors of five values exceed it about once in 10^7.
MAX_DISTANCE = 6.5
# Smallest standard deviation assumed for each statistic, as most texts have no symbols or repeats at all.
SPREADS = {"word_length": 0.05, "variety": 0.03, "symbols": 0.01, "dup_lines": 0.12, "repeats": 0.05}
NAMES = list(SPREADS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]

LANGUAGE_GROUP = "concat('language ', coalesce(lang, ''))"
SOURCE_GROUP = f"concat({LANGUAGE_GROUP}, ' source ', coalesce(source, ''))"


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that occurs at least twice in ``words``."""
    width = REPEAT_WINDOW

    def covered(grams: Column) -> Column:
        placed = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
        same = lambda x, other: F.coalesce(x["gram"] == other["gram"], F.lit(False))
        repeats = let(placed, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        steps = let(starts, lambda s: F.transform(s, lambda at, k: F.least(F.lit(width), F.coalesce(F.get(s, k + 1) - at, F.lit(width)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    grams = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda k: F.xxhash64(F.slice(words, k, width)))
    counted = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) >= width, counted).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_distinct, n_symbols, n_lines, n_dup_lines, n_repeat_words``, all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{SPACE}+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct"), repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
    ))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    return let(F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.alias("n_symbols")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"),
        s["w"]["n_distinct"].alias("n_distinct"), s["n_symbols"].alias("n_symbols"),
        s["l"]["n_lines"].alias("n_lines"), s["l"]["n_dup_lines"].alias("n_dup_lines"), s["w"]["n_repeat_words"].alias("n_repeat_words"),
    ))


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def vector(stats: Column) -> Column:
    """The transformed statistics, scaled by their assumed spreads."""
    share = lambda part, whole: stats[part] / F.greatest(stats[whole], F.lit(1))
    values = {
        "word_length": F.log(F.greatest(share("word_chars", "n_words"), F.lit(1.0))),
        "variety": F.log(stats["n_distinct"] + 1) / F.log(stats["n_words"] + 1.5),
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
    }
    return F.array(*[values[name] / spread for name, spread in SPREADS.items()])


def squared_distance(x: Column, centre: Column, whitening: Column) -> Column:
    """Squared Mahalanobis distance: the squared length of the whitened difference from the centre."""
    apart = [x[i] - centre[i] for i in range(len(NAMES))]
    rows = [sum((whitening[PAIRS.index((i, j))] * apart[j] for j in range(i)), whitening[PAIRS.index((i, i))] * apart[i]) for i in range(len(NAMES))]
    return sum((F.pow(row, F.lit(2.0)) for row in rows[1:]), F.pow(rows[0], F.lit(2.0)))


def with_whitening(moments: DataFrame) -> DataFrame:
    """Replace the covariances ``c..`` by the array ``whitening``: the inverse of their Cholesky factor, row by row.

    ``size`` is the logarithm of their determinant.
    One is added to every variance: the assumed spreads, in which the vectors are measured.
    """
    size, col = range(len(NAMES)), lambda kind, i, j: F.col(f"{kind}{i}{j}")
    dot = lambda products: sum(products, F.lit(0.0))
    for j in size:
        rest = F.coalesce(col("c", j, j), F.lit(0.0)) + 1 - dot(col("f", j, k) * col("f", j, k) for k in range(j))
        moments = moments.withColumn(f"f{j}{j}", F.sqrt(rest))
        below = {f"f{i}{j}": (F.coalesce(col("c", i, j), F.lit(0.0)) - dot(col("f", i, k) * col("f", j, k) for k in range(j))) / col("f", j, j) for i in size if i > j}
        moments = moments.withColumns(below) if below else moments
    for i in size:
        inverse = {f"w{i}{j}": -dot(col("f", i, k) * col("w", k, j) for k in range(j, i)) / col("f", i, i) for j in range(i)}
        moments = moments.withColumns(inverse | {f"w{i}{i}": 1 / col("f", i, i)})
    log_determinant = 2 * sum((F.log(col("f", i, i)) for i in size), F.lit(0.0))
    covariance = F.array(*[F.coalesce(col("c", i, j), F.lit(0.0)) for i, j in PAIRS])
    whitening = F.array(*[col("w", i, j) for i, j in PAIRS])
    return moments.select("group", "start", log_determinant.alias("size"), "centre", covariance.alias("covariance"), whitening.alias("whitening"))


def fit(vectors: DataFrame) -> DataFrame:
    """``centre`` and ``covariance`` for each ``group`` of ``vectors``, from the column ``x``."""
    each = range(len(NAMES))
    flat = stored(vectors.select("group", *[F.col("x")[i].alias(f"x{i}") for i in each]), "vectors")
    x = F.array(*[f"x{i}" for i in each])
    unit = F.array(*[F.lit(float(i == j)) for i, j in PAIRS])
    quantiles = flat.groupBy("group").agg(*[F.percentile_approx(f"x{i}", STARTS).alias(f"q{i}") for i in each])
    starts = F.array(*[F.array(*[F.col(f"q{i}")[n] for i in each]) for n in range(len(STARTS))])
    falling = stored(quantiles.select("group", F.posexplode(starts).alias("start", "centre")).select("*", unit.alias("whitening"), F.lit(math.inf).alias("least")), "starts")
    fits = []
    while not fits or not falling.isEmpty():
        measured = flat.join(falling, "group").select(flat["*"], "start", squared_distance(x, F.col("centre"), F.col("whitening")).alias("d"))
        reach = stored(measured.groupBy("group", "start").agg(F.percentile_approx("d", CORE_SHARE).alias("reach")), "reaches")
        moments = measured.join(reach, ["group", "start"]).filter("d <= reach").groupBy("group", "start").agg(
            F.array(*[F.avg(f"x{i}") for i in each]).alias("centre"),
            *[(CORE_FACTOR * F.covar_pop(f"x{i}", f"x{j}")).alias(f"c{i}{j}") for i, j in PAIRS],
        )
        refitted = with_whitening(moments).join(falling.select("group", "start", "least"), ["group", "start"])
        fits.append(stored(refitted, "estimates"))
        falling = fits[-1].filter(F.col("size") < F.col("least") - MIN_FALL).select("group", "start", "centre", "whitening", F.col("size").alias("least"))
    smallest = reduce(DataFrame.unionByName, fits).groupBy("group").agg(F.min(F.struct("size", "centre", "covariance")).alias("fit"))
    return stored(smallest.select("group", "fit.centre", "fit.covariance"), "estimates")


def estimates(measured: DataFrame) -> DataFrame:
    """``centre`` and ``whitening`` for each source in each language, from the documents' ``lang``, ``source`` and ``_stats``."""
    vectors = measured.filter(~base_failed(F.col("_stats"))).select(
        F.expr(SOURCE_GROUP).alias("own"), F.expr(LANGUAGE_GROUP).alias("whole"), vector(F.col("_stats")).alias("x")
    )
    fits = fit(vectors.select(F.explode(F.array("own", "whole")).alias("group"), "x"))
    named = lambda name: fits.select(F.col("group").alias(name), F.struct("centre", "covariance").alias(f"{name}_fit"))
    sources = vectors.groupBy("own", "whole").count().join(named("own"), "own").join(named("whole"), "whole")
    share = F.col("count") / (F.col("count") + LANGUAGE_WEIGHT)
    blend = lambda field: F.zip_with(f"own_fit.{field}", f"whole_fit.{field}", lambda own, whole: share * own + (1 - share) * whole)
    blended = sources.select(F.col("own").alias("group"), F.lit(0).alias("start"), blend("centre").alias("centre"), blend("covariance").alias("c"))
    moments = blended.select("group", "start", "centre", *[F.col("c")[n].alias(f"c{i}{j}") for n, (i, j) in enumerate(PAIRS)])
    return stored(with_whitening(moments).select("group", "centre", "whitening"), "blended-estimates")


def with_verdict(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the boolean ``_kept`` to documents that have ``_stats``."""
    fitted = groups.select(F.col("group").alias("_group"), F.struct("centre", "whitening").alias("_fit"))
    joined = docs.join(fitted, F.expr(SOURCE_GROUP) == F.col("_group"), "left")
    distance = squared_distance(vector(F.col("_stats")), F.col("_fit.centre"), F.col("_fit.whitening"))
    kept = ~base_failed(F.col("_stats")) & (distance <= MAX_DISTANCE**2)
    return joined.withColumn("_kept", F.coalesce(kept, F.lit(False))).drop("_group", "_fit")


def judge(docs: DataFrame) -> DataFrame:
    """Add the struct ``_stats`` of text statistics and the boolean ``_kept`` to every document.

    A null language or source counts as an empty name. Statistics are measured once for the
    estimates, then again beside each document, so that no text is ever shuffled.
    """
    stats = text_statistics(F.col("text")).alias("_stats")
    groups = estimates(stored(docs.select("lang", "source", stats), "statistics"))
    return with_verdict(docs.select("*", stats), groups)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, whether it fails the base rules, and whether it is kept."""
    docs = read(spark, root, "documents").select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("_stats"))
    measured = stored(docs, "statistics")
    return with_verdict(measured, estimates(measured)).select(
        "doc_id", *[F.col(f"_stats.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(F.col("_stats")).alias("base_failed"), F.col("_kept").alias("kept"),
    )
