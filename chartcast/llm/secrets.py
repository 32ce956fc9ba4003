"""Finding and masking secrets in text.

Three patterns find keys by their form: values assigned to telling names, cloud access keys
and long hexadecimal strings. Other keys look random: a window slides over each candidate
string, or what the patterns leave of it, and the Shannon entropy of the characters in it is updated from the counts of the
character that leaves and the one that enters. A window above the threshold of the
string's character class marks the whole string, unless an allowed form explains it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.tables import let, read

# Kinds of spans in their order; the pattern, the group whose length counts, and the least length.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*BASE_KINDS, "entropy"]

WINDOW = 20
# Strings that may be keys: long runs of key characters that hold a digit.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes, narrowest first, with the bits per character that a window must reach: 99 of 100 random
# windows of the class do, for letters of one case also those of the 32 characters of base32.
CLASSES = {"[0-9]+": math.inf, "[0-9a-fA-F]+": 2.9, "([0-9a-z]+|[0-9A-Z]+)": 3.34, ".+": 3.64}
# Forms that look random but are no secrets: identifiers in groups, dates, paths and names in words.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9T_-]*",
    r"/?([A-Za-z]+|[0-9]+)([/_=+-]+([A-Za-z]+|[0-9]+))*+/?",
]
MASK = "[secret]"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of structs ``start, end, part``: every match, and the length of its ``group``.

    The text between matches gives their positions, as splitting and extracting walk it alike.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    parts = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    lengths = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), parts.alias("part"))
    spans = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int, part: int>>)").alias("spans")),
        lambda seen, x: F.struct(
            (seen["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
            F.when(x["found"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(x["gap"])).alias("start"), (seen["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"),
                F.length(x["part"]).alias("part"),
            )))).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.expr("cast(array() as array<struct<start: int, end: int, part: int>>)"))


def spans_of(text: Column, kind: str) -> Column:
    pattern, group, least = BASE_KINDS[kind]
    kept = F.filter(matches(text, pattern, group), lambda m: m["part"] >= least)
    return F.transform(kept, lambda m: span(m, kind))


def span(match: Column, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), match["end"].alias("end"))


def highest_entropy(candidate: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of ``WINDOW`` characters.

    For counts c of the characters in a window of n, the entropy is log n - sum(c log c) / n.
    As the window moves by one character only two counts change, and with them two terms.
    """
    term = lambda count: F.when(count > 1, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)

    def slide(chars: Column) -> Column:
        count = lambda seen, char: F.coalesce(F.element_at(seen["counts"], char), F.lit(0))
        alphabet = F.array_distinct(chars)

        def changed(seen: Column, char: Column, by: int) -> Column:
            now = count(seen, char)
            return F.struct(
                F.transform_values(seen["counts"], lambda k, v: F.when(k == char, v + by).otherwise(v)).alias("counts"),
                (seen["total"] - term(now) + term(now + by)).alias("total"), seen["least"].alias("least"),
            )

        def step(seen: Column, at: Column) -> Column:
            entered = lambda: let(seen, lambda s: changed(s, F.get(chars, at), 1))
            left = F.when(at < WINDOW, entered()).otherwise(let(entered(), lambda s: changed(s, F.get(chars, at - WINDOW), -1)))
            return let(left, lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(at >= WINDOW - 1, F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least"),
            ))

        start = F.struct(
            F.map_from_arrays(alphabet, F.transform(alphabet, lambda c: F.lit(0))).alias("counts"),
            F.lit(0.0).alias("total"), F.lit(float(WINDOW * WINDOW)).alias("least"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)

    return let(F.filter(F.split(candidate, ""), lambda char: char != ""), slide)


def outside(match: Column, base: Column) -> Column:
    """The parts ``start, end`` of a match that no base span covers."""
    touching = F.array_sort(F.filter(base, lambda b: (b["start"] < match["end"]) & (match["start"] < b["end"])))
    part = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.aggregate(
        touching,
        F.struct(match["start"].alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("parts")),
        lambda seen, b: F.struct(
            F.greatest(seen["at"], b["end"]).alias("at"),
            F.when(b["start"] > seen["at"], F.concat(seen["parts"], part(seen["at"], b["start"]))).otherwise(seen["parts"]).alias("parts"),
        ),
        lambda seen: F.concat(seen["parts"], part(seen["at"], match["end"])),
    )


def random_spans(text: Column, base: Column) -> Column:
    """Candidates, or what base spans leave of them, that have a high entropy and no allowed form."""
    def is_secret(match: Column) -> Column:
        candidate = F.substring(text, match["start"] + 1, match["end"] - match["start"])
        limit = F.lit(math.inf)
        for pattern, bits in reversed(CLASSES.items()):
            limit = F.when(candidate.rlike(f"^{pattern}$"), bits).otherwise(limit)
        allowed = candidate.rlike("|".join(f"^{form}$" for form in ALLOWED))
        short = match["end"] - match["start"] < WINDOW
        return F.when(short | allowed, False).otherwise(highest_entropy(candidate) >= limit)

    parts = F.flatten(F.transform(matches(text, CANDIDATE), lambda m: outside(m, base)))
    return F.transform(F.filter(parts, is_secret), lambda m: span(m, "entropy"))


def secret_spans(text: Column) -> Column:
    """Array of structs ``start, rank, end`` in order: where secrets lie, in characters, and their kind's place in ``KINDS``.

    A null text has none. Spans of different kinds may overlap.
    """
    def all_spans(text: Column) -> Column:
        base = F.concat(*[spans_of(text, kind) for kind in BASE_KINDS])
        return let(base, lambda found: F.array_sort(F.concat(found, random_spans(text, found))))

    return let(F.coalesce(text, F.lit("")), all_spans)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``MASK``."""
    pieces = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit("").alias("text")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            F.when((s["start"] < seen["end"]), seen["text"]).otherwise(
                F.concat(seen["text"], F.substring(text, seen["end"] + 1, s["start"] - seen["end"]), F.lit(MASK))
            ).alias("text"),
        ),
        lambda seen: F.concat(seen["text"], F.substring(text, seen["end"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """Mask the secrets in every text; a column ``n_chars`` follows the new length."""
    text = let(F.struct(F.col("text").alias("text"), secret_spans(F.col("text")).alias("spans")), lambda x: masked(x["text"], x["spans"]))
    clean = docs.withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where the secrets in every document lie, and how many of each base kind there are."""
    found = read(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("_spans"))
    base = F.filter("_spans", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
