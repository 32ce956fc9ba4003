"""Judging URLs by curated rules, and all others by the templates of their paths.

The paths of each host form a tree. Segments that vary from page to page (numbers, and places
in a path where nearly every page has a value of its own) become wildcards, so that pages
from one program share a template. URLs that a rule covers serve as labelled examples.
Branches below the same parent whose labels do not differ significantly are merged, and a
branch is rejected if the smoothed share of blocked examples in it is too high. A branch
without examples is judged by those of the same template on other hosts; if there are none
either, by those below its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.llm.tables import read, stored

# Curated rules by verdict: a host, which stands for its subdomains too, and the start of a path.
RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}

# A place in a host's paths varies if it has this many values and so few pages for each.
MIN_VALUES = 20
PAGES_PER_VALUE = 3.0
# Branches merge if their shares of blocked examples differ by no more standard errors than this.
MERGE_ERRORS = 2.0
# A smoothed share starts from this many examples, or hosts. Where nothing else is known, this share of them is blocked.
PRIOR_WEIGHT = 4.0
PRIOR_BLOCKED = 0.2
MAX_BLOCKED = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def templates(urls: DataFrame) -> DataFrame:
    """Add ``_parent`` and ``_branch``: the path's template without and with its last fixed segment.

    ``urls`` has ``host`` and ``path``.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    placed = urls.select("host", F.posexplode(segments).alias("place", "segment")).filter(~F.col("segment").rlike("[0-9]"))
    values = placed.groupBy("host", "place").agg(F.approx_count_distinct("segment").alias("values"), F.count("*").alias("pages"))
    varying = stored(
        values.filter((F.col("values") >= MIN_VALUES) & (F.col("pages") < PAGES_PER_VALUE * F.col("values")))
        .groupBy("host").agg(F.collect_list("place").alias("_varying")),
        "varying-segments",
    )
    general = F.transform(segments, lambda s, place: F.when(
        s.rlike("[0-9]") | F.coalesce(F.array_contains("_varying", place), F.lit(False)), "*"
    ).otherwise(s))
    fixed = F.coalesce(F.array_max(F.transform("_template", lambda s, place: F.when(s != "*", place))), F.lit(-1))
    parent = F.transform("_template", lambda s, place: F.when(place == F.col("_fixed"), "*").otherwise(s))
    return (
        urls.join(varying, "host", "left").withColumn("_template", general).withColumn("_fixed", fixed)
        .withColumn("_parent", F.array_join(parent, "/")).withColumn("_branch", F.array_join("_template", "/"))
        .drop("_varying", "_template", "_fixed")
    )


def share_across_hosts(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Smoothed share of blocked examples for ``keys``. Each host counts once, so that no large one decides for all."""
    hosts = counts.filter("n > 0").groupBy("host", *keys).agg((F.sum("blocked") / F.sum("n")).alias("share"))
    return hosts.groupBy(*keys).agg(((F.sum("share") + PRIOR_WEIGHT * PRIOR_BLOCKED) / (F.count("*") + PRIOR_WEIGHT)).alias(name))


def branch_verdicts(labelled: DataFrame) -> DataFrame:
    """Verdict for each ``host``, ``_parent``, ``_branch``, from the rows' boolean ``_blocked`` (null: no example)."""
    counts = stored(labelled.groupBy("host", "_parent", "_branch").agg(
        F.count("_blocked").alias("n"), F.coalesce(F.count_if("_blocked"), F.lit(0)).alias("blocked")
    ), "url-examples")
    parents = counts.groupBy("host", "_parent").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.greatest("all_n", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    alike = (F.col("n") == 0) | (F.abs(F.col("blocked") / F.greatest("n", F.lit(1)) - share) <= MERGE_ERRORS * error)
    grouped = counts.join(parents, ["host", "_parent"]).withColumn("_group", F.when(alike, F.lit("*")).otherwise(F.concat(F.lit("/"), "_branch")))
    merged = grouped.groupBy("host", "_parent", "_group").agg(F.sum("n").alias("group_n"), F.sum("blocked").alias("group_blocked"))
    known = (
        grouped.join(merged, ["host", "_parent", "_group"])
        .join(share_across_hosts(counts, ["_parent", "_branch"], "same_template"), ["_parent", "_branch"], "left")
        .join(share_across_hosts(counts, ["_parent"], "same_parent"), "_parent", "left")
    )
    # Examples of the same template elsewhere say more about a branch than its neighbours on the host.
    elsewhere = (F.col("n") == 0) & F.col("same_template").isNotNull()
    expected = F.coalesce("same_template", "same_parent", F.lit(PRIOR_BLOCKED))
    own = (F.col("group_blocked") + PRIOR_WEIGHT * expected) / (F.col("group_n") + PRIOR_WEIGHT)
    purity = F.when(elsewhere, expected).otherwise(own)
    return known.select("host", "_parent", "_branch", F.when(purity > MAX_BLOCKED, "block").otherwise("allow").alias("_verdict"))


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for the ``page_id`` and ``url`` of every page.

    A null URL, or one without ``://``, has an empty host and path. Repeated rows stay.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules, F.lit(None).cast("string"))
    shaped = stored(templates(parsed.withColumn("_ruled", ruled)), "url-templates")
    learned = stored(branch_verdicts(shaped.withColumn("_blocked", F.col("_ruled") == "block")), "url-verdicts")
    return shaped.join(learned, ["host", "_parent", "_branch"]).select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", "_verdict").alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged_urls(read(spark, root, "pages").select("page_id", "url"))
