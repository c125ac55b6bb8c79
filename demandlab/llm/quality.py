"""Grade document quality using ordinal regression on hashed text features."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from demandlab.functions.sql import literal, to_named_columns
from demandlab.llm.frames import join_lookup, store, unnest_row, nest_row
from demandlab.llm.ordinal import SparseRows, fit_ordinal, sigmoid
from demandlab.llm.words import (
    PUNCTUATION_TRANSLATION,
    sorted_unique,
    hash_words,
    batch_texts,
)
from demandlab.operators.joins import measure_size

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_ENTRIES = 5_000_000

# Feature layout: hashed words and stems, then byte frequencies, then two repetition ratios.
STEM_BYTES = 4
WORD_FEATURES = 2**20
_N_FEATURES = WORD_FEATURES + 256 + 2

# Word features are log(1 + percentage frequency). Ratio features are scaled to a similar magnitude.
_SHARE_SCALE = 10.0

# Minimum G-test statistic against the grades, per degree of freedom, for selecting a word.
# With three grades, the false positive rate is about 1 in 20,000.
MIN_EVIDENCE = 10.0
MIN_WORDS = 20

_SPARSE_VECTOR_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: ascending ``grades``, thresholds between adjacent ones, and shared weights.

    A model fitted without ratings has no grades. It returns null predictions and keeps every
    document.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, the ``tail_probability`` of reaching ``min_grade``, and ``kept``.

        Predictions depend only on the text, so duplicates get the same result. Null text is
        treated as empty. The ``min_probability`` threshold is inclusive.
        """
        scored_docs = nest_row(docs, "text").select(
            "row", self._estimate(min_grade).alias("estimate")
        )
        should_keep = coalesce(col("tail_probability") >= min_probability, lit(True))
        decisions = scored_docs.select("row", "estimate.*").withColumn(
            "kept", should_keep
        )
        return unnest_row(decisions, ["expected_grade", "tail_probability", "kept"])

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``grade`` marks as ``kept``, unchanged."""
        return unnest_row(
            self.grade(nest_row(docs, "text"), min_grade, min_probability).where("kept")
        )

    def _estimate(self, min_grade: float) -> Column:
        field_names = ["expected_grade", "tail_probability"]
        if not len(self.grades):
            return struct(
                *(lit(None).cast("double").alias(name) for name in field_names)
            )
        grades, thresholds = self.grades, self.thresholds
        active_features = np.flatnonzero(self.weights).astype(np.int32)
        active_weights = self.weights[active_features].astype(np.float32)

        @arrow_udf("expected_grade double, tail_probability double")
        def estimate_grade(texts: pa.Array) -> pa.Array:
            weights = np.bincount(active_features, active_weights, _N_FEATURES)
            scores = [
                extract_hashed_features(batch).scores(weights)
                for batch in batch_texts(texts)
            ]
            exceedance_probs = sigmoid(
                np.concatenate([[], *scores])[:, None] - thresholds
            )
            grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
            tail_probs = grade_probs[:, grades >= min_grade].sum(axis=1)
            return pa.StructArray.from_arrays(
                [(grade_probs * grades).sum(axis=1), tail_probs], field_names
            )

        return estimate_grade("text")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    penalty: float = 0.1,
    max_rows: int = MAX_TRAINING_ROWS,
    max_entries: int = MAX_TRAINING_ENTRIES,
) -> QualityModel:
    """Fit the model to the documents labelled in ``ratings`` (``doc_id``, ``grade``).

    Training uses a hash-based sample of whole documents, capped at ``max_rows`` rows and
    ``max_entries`` feature entries in total. Ratings with a null id or grade, or with no matching
    document, are ignored. Duplicate ids count once, using their minimum grade and maximum text.
    """
    valid_ratings = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = store(
        valid_ratings.withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(max_rows)
    )
    texts = join_lookup(docs.select("doc_id", "text"), sample, "doc_id")
    texts = texts.groupBy("turn", "grade").agg(F.max("text").alias("text"))
    examples = store(
        texts.select("turn", "grade", _features_column("text").alias("x"))
    ).frame
    metadata = (
        examples.selectExpr("turn", "grade", "size(x.features) AS n")
        .toArrow()
        .sort_by("turn")
    )
    metadata = metadata[
        : np.searchsorted(np.cumsum(metadata["n"]), max_entries, side="right")
    ]
    grades, labels, grade_counts = np.unique(
        metadata["grade"], return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(_N_FEATURES))

    examples = examples.where(col("turn") <= metadata["turn"][-1].as_py())
    words = _select_informative_words(
        examples, dict(zip(grades.tolist(), grade_counts.tolist(), strict=True))
    )
    rows = _collect_examples(examples, words)
    weights, thresholds = fit_ordinal(rows, labels, _N_FEATURES, penalty)

    residuals = labels - sigmoid(rows.scores(weights)[:, None] - thresholds).sum(axis=1)
    residual_table = pa.table({"turn": metadata["turn"], "residual": residuals})
    rows = _collect_examples(
        examples,
        np.append(words, _select_words_by_residual(examples, residual_table, words)),
    )
    weights, thresholds = fit_ordinal(rows, labels, _N_FEATURES, penalty)
    return QualityModel(grades, thresholds, weights)


def _select_informative_words(
    examples: DataFrame, grade_counts: Mapping[float, int]
) -> np.ndarray:
    """Select words associated with the grade by a G-test. The rest would cause overfitting."""
    n_rows = sum(grade_counts.values())
    cell_terms = []
    for grade, grade_count in grade_counts.items():
        n_with_word = f"count_if(grade = {literal(grade)})"
        marginals = {
            n_with_word: "count(*)",
            f"{grade_count} - {n_with_word}": f"{n_rows} - count(*)",
        }
        for observed, marginal in marginals.items():
            expected = f"({marginal}) * {literal(grade_count / n_rows)}"
            cell_terms.append(
                f"coalesce(2 * ({observed}) * ln(try_divide({observed}, {expected})), 0)"
            )
    word_stats = (
        examples.selectExpr("grade", "explode(x.features) AS word")
        .where(f"word < {WORD_FEATURES}")
        .groupBy("word")
        .agg(*to_named_columns(evidence=" + ".join(cell_terms)))
        .toArrow()
    )
    g_statistics = word_stats["evidence"].to_numpy()
    cutoff = np.sort(g_statistics)[-MIN_WORDS:].min(
        initial=MIN_EVIDENCE * (len(grade_counts) - 1)
    )
    return word_stats["word"].to_numpy()[g_statistics >= cutoff]


def _select_words_by_residual(
    examples: DataFrame, residual_table: pa.Table, selected_words: np.ndarray
) -> np.ndarray:
    """Select up to ``MIN_WORDS`` more words most associated with the first fit's ``residual``."""
    residuals = measure_size(examples.sparkSession.createDataFrame(residual_table))
    word_scores = (
        join_lookup(examples, residuals, "turn")
        .selectExpr(
            "residual", "inline(arrays_zip(x.features, x.values)) AS (word, value)"
        )
        .where(f"word < {WORD_FEATURES}")
        .groupBy("word")
        .agg(*to_named_columns(pull="abs(sum(bigint(1e6 * residual * value)))"))
        .toArrow()
    )
    ranked_words = word_scores.sort_by([("pull", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()
    return ranked_words[~np.isin(ranked_words, selected_words)][:MIN_WORDS]


def _collect_examples(examples: DataFrame, selected_words: np.ndarray) -> SparseRows:
    """Collect the examples in ``turn`` order, dropping unselected words on the executors."""

    @arrow_udf(from_arrow_type(_SPARSE_VECTOR_TYPE))
    def filter_features(rows: pa.Array) -> pa.Array:
        mask = np.arange(_N_FEATURES) >= WORD_FEATURES
        mask[selected_words] = True
        entries = ([field.values.to_numpy() for field in row.values()] for row in rows)
        return pa.array(
            [
                (indices[mask[indices]], values[mask[indices]])
                for indices, values in entries
            ],
            _SPARSE_VECTOR_TYPE,
        )

    table = (
        examples.select("turn", filter_features("x").alias("x"))
        .toArrow()
        .sort_by("turn")
    )
    features, values = table["x"].combine_chunks().flatten()
    arrays = features.flatten(), values.flatten(), features.value_lengths()
    return SparseRows(*map(np.asarray, arrays))


def extract_hashed_features(texts: list[bytes]) -> SparseRows:
    """Extract hashed word and stem, byte frequency and repetition features from each text."""
    features, values = zip(*_text_features(texts), strict=True)
    sizes = np.array([len(row) for row in features])
    return SparseRows(np.concatenate(features), np.concatenate(values), sizes)


def _text_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = hash_words(texts, PUNCTUATION_TRANSLATION)
    stems = hash_words(texts, PUNCTUATION_TRANSLATION, STEM_BYTES)
    trigrams = words.chains(3)
    hash_buckets = (
        np.column_stack([words.hashes, stems.hashes]) % WORD_FEATURES
    ).astype(np.int32)
    for text, (start, end) in zip(texts, pairwise(words.offsets.tolist()), strict=True):
        word_features, counts = np.unique(hash_buckets[start:end], return_counts=True)
        n_words = max(end - start, 1)
        log_frequencies = np.log1p(100 * counts / n_words)
        repetition_ratios = [
            1 - len(sorted_unique(hashes[start:end])) / n_words
            for hashes in (words.hashes, trigrams)
        ]
        byte_frequencies = np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        ) / max(len(text), 1)
        ratios = np.append(np.sqrt(byte_frequencies), repetition_ratios)
        nonzero_indices = np.flatnonzero(ratios)
        yield (
            np.concatenate(
                [word_features, WORD_FEATURES + nonzero_indices], dtype=np.int32
            ),
            np.concatenate(
                [log_frequencies, _SHARE_SCALE * ratios[nonzero_indices]],
                dtype=np.float32,
            ),
        )


def _features_column(text_column: str) -> Column:
    @arrow_udf(from_arrow_type(_SPARSE_VECTOR_TYPE))
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row for batch in batch_texts(texts) for row in _text_features(batch)],
            _SPARSE_VECTOR_TYPE,
        )

    return extract_features(text_column)
