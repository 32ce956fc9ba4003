"""From raw documents to packed training sequences, in five stages.

Every stage works on what the one before it kept. The results between stages are written
to the shared checkpoint folder, so a lost executor never costs more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartcast.llm.decontamination import contamination
from chartcast.llm.packing import pack_documents
from chartcast.llm.quality import judge
from chartcast.llm.secrets import without_secrets
from chartcast.llm.simhash import without_near_duplicates
from chartcast.llm.tables import read, ship_package, stored
from chartcast.llm.token_ids import default_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers among those of their source."""
    return judge(docs).filter("_kept").select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination(docs, read(spark, sf_dir, "benchmark")).filter("_leak.n_hit = 0").select(docs.columns)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return without_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    ship_package(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
