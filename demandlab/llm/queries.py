"""Corpus queries that run each operator on a full table, with signature ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandlab.functions.sql import literal
from demandlab.llm import credentials, privacy
from demandlab.llm.copies import find_exact_duplicates
from demandlab.llm.fingerprints import SpotSignatures
from demandlab.llm.frames import TEXT
from demandlab.llm.jaccard import find_near_duplicates
from demandlab.llm.mixing import MixConfig, weight_round_robin, plan_mix
from demandlab.llm.packing import pack_documents
from demandlab.llm.quality import QualityModel, fit_quality_model
from demandlab.llm.sharding import ShardTree, assign_shards
from demandlab.llm.spans import SpanRule, with_spans
from demandlab.llm.warc import list_records, read_archives, write_archives
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load, load_repartitioned

JUNK, TOXIC, CLEAN = range(3)

MIX_CONFIG = MixConfig(weight_round_robin([3, 1, 2]), volume=1.5, max_rate=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards, and report their shard after adding a 17th in a new region."""
    tree = ShardTree.regular(16)
    expanded_tree = ShardTree.regular(17)
    doc_metadata = load(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({TEXT}) + 1L AS size",
        f"crc32({TEXT}) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(doc_metadata, tree).withColumn(
        "grown_shard", expanded_tree.shard_of("doc_id")
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with matching spot signatures."""
    return SpotSignatures().match(_load_documents(spark, data_dir))


def labelled_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on labels mapped to three grades: junk, toxic and clean."""
    grade_expr = f"""CASE WHEN quality = 0 THEN {JUNK}
        WHEN quality = 1 AND toxic = 1 THEN {TOXIC}
        WHEN quality = 1 AND toxic = 0 THEN {CLEAN} END AS grade"""
    return fit_quality_model(
        docs, load(spark, data_dir, "labels").selectExpr("doc_id", grade_expr)
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep/drop decision."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return labelled_quality_model(spark, docs, data_dir).grade(docs, CLEAN).drop("text")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), width=4, similarity=0.85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(load_repartitioned(spark, data_dir, "pages", "page_id"), archive_dir)
    return list_records(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets found in each document.

    A secret that appears active and has a single owner also gets a ``live`` span.
    """
    docs = _load_documents(spark, data_dir)
    spans_expr = """array_compact(array(struct(kind, start),
        if(verdict = 'live', struct(verdict AS kind, secret_start AS start), NULL)))"""
    spans = credentials.scan_secrets(docs).selectExpr(
        "key", "end", f"inline({spans_expr})"
    )
    annotated_docs = with_spans(
        docs.select("doc_id", "text"), spans, (*credentials.KINDS, "live")
    )
    return _build_span_report(annotated_docs, credentials.BASE_RULES, ["live"])


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, along with related terms to generalise or remove."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    annotated_docs = with_spans(docs, privacy.find_personal_data(docs), privacy.KINDS)
    return _build_span_report(
        annotated_docs, privacy.BASE_RULES, ["generalised", "removed"]
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping duplicate texts in separate sequences."""
    return pack_documents(_load_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = _load_documents(spark, data_dir).selectExpr(
        "doc_id", "text", f"sha2({TEXT}, 256) AS text_sha256"
    )
    duplicate_groups = find_exact_duplicates(docs, carry=["text_sha256"])
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    mix_plan = plan_mix(_load_documents(spark, data_dir), MIX_CONFIG)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "documents", "doc_id")


def _build_span_report(
    annotated_docs: DataFrame,
    base_rules: Sequence[SpanRule],
    extra_kinds: Sequence[str],
) -> DataFrame:
    """Return span counts by kind, a digest of the ``base_rules`` spans, and all spans as text."""

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, span -> span.kind IN ({', '.join(map(literal, kinds))}))"

    def count_spans(kind: str) -> str:
        return f"bigint(size({filter_spans(kind)})) AS n_{kind}"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_kinds = [rule.kind for rule in base_rules]
    return annotated_docs.selectExpr(
        "doc_id",
        *map(count_spans, base_kinds),
        f"sha2({format_spans(filter_spans(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        *map(count_spans, extra_kinds),
    )
