"""Artist names that are spelled in several ways."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcast.functions.text import credited_names


def name_words(name: str) -> str | None:
    """A name's different words in order, without case, accents and punctuation; None if no word is left."""
    plain = unicodedata.normalize("NFD", name.lower())
    kept = "".join(c for c in plain if c.isspace() or unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    return " ".join(sorted(set(kept.split()))) or None


def word_set(name: Column) -> Column:
    """``name_words`` of each name; Spark has no function that decomposes characters."""

    @F.pandas_udf("string")
    def words(names: pd.Series) -> pd.Series:
        return names.map(name_words)

    return words(name)


def name_counts(tables: list[tuple[DataFrame, Column]]) -> DataFrame:
    """``(spelling, n_rows)`` over tables, each with an array of the names in a row. A row counts once per name.

    Equal arrays are counted before they are taken apart.
    """
    counted = [
        rows.select(F.array_distinct(names).alias("names")).groupBy("names").count().select(F.explode("names").alias("spelling"), "count")
        for rows, names in tables
    ]
    return reduce(DataFrame.unionByName, counted).filter("spelling is not null").groupBy("spelling").agg(F.sum("count").alias("n_rows"))


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """Spellings that share their set of words with others, and the commonest among them (ties: the smallest)."""
    keyed = counts.withColumn("_words", word_set(F.col("spelling"))).filter("_words is not null")
    alike = Window.partitionBy("_words")
    best = F.max_by("spelling", F.struct("n_rows", "_rank")).over(alike)
    ranked = keyed.withColumn("_rank", -F.row_number().over(alike.orderBy("spelling")))
    return ranked.withColumn("suggestion", best).withColumn("_n", F.count("*").over(alike)).filter("_n > 1").select("spelling", "n_rows", "suggestion")


def suggest_artist_spellings(chart: DataFrame, audio: DataFrame, lyrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names in the credits of three tables and in the catalogue's artist lists, where they are spelled differently."""
    credits = [(df, credited_names(F.col("performer"))) for df in (chart, audio, lyrics)]
    return suggest_spellings(name_counts([*credits, (catalog, F.transform("artists", lambda artist: artist["name"]))]))
