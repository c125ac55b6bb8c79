"""Transform raw documents into packed training sequences using the ``demandlab.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages
except the last return unmodified rows of ``docs``. Null text is treated as empty, and an empty
input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from demandlab.llm.copies import drop_exact_duplicates
from demandlab.llm.jaccard import drop_near_duplicates
from demandlab.llm.mixing import mix_sources
from demandlab.llm.packing import pack_documents
from demandlab.llm.queries import CLEAN, MIX_CONFIG, labelled_quality_model
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import JobOutputs, load


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic. Keep all rows if there are no usable labels."""
    return labelled_quality_model(spark, docs, sf_dir).select(docs, CLEAN)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row keeps its id and appears at most twice."""
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-word sequences, placing repeated rows in different sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_clean_prose),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is materialized as Parquet under ``out_dir``, which defaults to a scratch
    path in the cluster's shared directory.
    """
    outputs = JobOutputs(spark, out_dir or new_scratch_path(spark, "corpus"))
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
