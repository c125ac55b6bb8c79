"""Small synthetic test corpora and pure Python reference implementations."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence, Set
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from demandlab.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key kept size count place node value spans slice shard rate start end text_hash"
    " pages edits estimate _salt _part"
).split()


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows of (doc_id, text) or (doc_id, text, source)."""
    padded_rows = ((*row, "web")[:3] for row in rows)
    df = create_local_dataframe(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return df.coalesce(partitions)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal columns or require quoting."""
    extra_exprs = (
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "odd.name")
    )
    return docs.selectExpr("*", *extra_exprs)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_words(seed: int, n_words: int, vocab_size: int = 100_000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def replace_random_words(words: Sequence[str], seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words and return the joined text."""
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return a text's word shingles, lowercasing ASCII letters only."""
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def is_similar(left: Set, right: Set, threshold: Fraction) -> bool:
    """Check whether two sets overlap with a Jaccard similarity of at least ``threshold``."""
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def components(sets: Mapping[int, Set], threshold: Fraction) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, comparing all pairs."""
    labels = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if labels[left] != labels[right] and is_similar(
            sets[left], sets[right], threshold
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
