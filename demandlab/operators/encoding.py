"""One-hot encoding of categorical inputs, and inspection of a feature table's indicator blocks."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from demandlab.columns import LEVEL_SEPARATOR, NULL_LEVEL, ROW_ID
from demandlab.errors import TooManyLevelsError
from demandlab.functions.sql import (
    array,
    literal,
    to_named_columns,
    literal_at,
    quote,
    struct,
)
from demandlab.operators.joins import lookup_join, measure_size, checkpoint_and_measure
from demandlab.operators.profiling import unpivot_levels, build_summary_rows
from demandlab.operators.ranking import number_rows
from demandlab.sources.tables import create_local_dataframe


class IndicatorColumn(NamedTuple):
    """A level of a categorical input and the name of its one-hot column."""

    input_name: str
    level: str | None
    column_name: str


def format_level_label(input_name: str, level: str | None) -> str:
    """Format a level's label as ``column___level``."""
    return input_name + LEVEL_SEPARATOR + (NULL_LEVEL if level is None else level)


@dataclass(frozen=True)
class CategoricalEncoder:
    """One-hot encoder holding each input's ordered levels as strings, with None for null.

    Levels are matched exactly. Unseen values are encoded as all zeros.
    """

    levels: Mapping[str, Sequence[str | None]]

    @cached_property
    def indicators(self) -> list[IndicatorColumn]:
        """All indicator columns in encoding order.

        Columns are named after their labels. Spark expands ``${...}`` in names and ignores
        case, so that pattern is sanitised and colliding names get their position appended.
        """
        indicators, used_names = [], set()
        for input_name, levels in self.levels.items():
            for level in levels:
                name = format_level_label(input_name, level).replace("${", "$_{")
                while name.casefold() in used_names:
                    name = f"{name}_{len(indicators) + 1}"
                used_names.add(name.casefold())
                indicators.append(IndicatorColumn(input_name, level, name))
        return indicators

    def columns(self) -> dict[str, str]:
        """Return the SQL expression for each indicator, keyed by column name."""
        return {
            column_name: f"double(string({quote(input_name)}) <=> {literal(level)})"
            for input_name, level, column_name in self.indicators
        }

    def place(self, input_name: str) -> str:
        """Return SQL for a value's 1-based index in the input's levels, or 0 if unseen."""
        levels = list(self.levels[input_name])
        levels_expr = f"CAST({array(map(literal, levels))} AS ARRAY<STRING>)"
        null_index = levels.index(None) + 1 if None in levels else 0
        return f"int(coalesce(array_position({levels_expr}, string({quote(input_name)})), {null_index}))"

    def set_places(self) -> list[str]:
        """Return SQL per input for the active 0-based index in ``indicators`` (known levels only)."""
        offsets = accumulate(map(len, self.levels.values()), initial=-1)
        return [
            f"({self.place(name)} + {offset})"
            for name, offset in zip(self.levels, offsets)
        ]

    def is_unseen(self, input_name: str) -> str:
        """Return a SQL predicate that is true when a value matches none of the input's levels."""
        return f"({self.place(input_name)} = 0)"

    def set_labels(self) -> str:
        """Return SQL for the array of active indicator labels in a one-hot encoded row."""
        cases: dict[str, list[str]] = {}
        for input_name, level, column_name in self.indicators:
            label = literal(format_level_label(input_name, level))
            cases.setdefault(input_name, []).append(
                f"WHEN {quote(column_name)} = 1 THEN {label}"
            )
        labels_expr = array(
            f"CASE {' '.join(branches)} END" for branches in cases.values()
        )
        return f"array_compact({labels_expr})"


def _count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per level and add ``number``, the sort key for levels of numeric columns."""
    dtypes = dict(df.dtypes)
    is_text = (
        f"{literal_at((dtypes[name] for name in columns), 'column_no')} = 'string'"
    )
    sort_key_expr = f"IF({is_text}, NULL, try_cast(level AS DOUBLE))"
    return (
        unpivot_levels(df, columns)
        .groupBy("column_no", "level")
        .agg(*to_named_columns(n_rows="count(*)", number=sort_key_expr))
    )


def _level_sort_order() -> list:
    return ["column_no", asc_nulls_last("number"), asc_nulls_last("level")]


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index all levels of the columns in encoding order, nulls last, with no cardinality limit."""
    name_expr = literal_at(columns, "column_no")
    label_expr = (
        f"concat({name_expr}, '{LEVEL_SEPARATOR}', coalesce(level, '{NULL_LEVEL}'))"
    )
    return number_rows(
        _count_levels(df, columns), _level_sort_order(), "place"
    ).selectExpr(
        "int(place) AS feature_no",
        f"{name_expr} AS column_name",
        "level",
        f"{label_expr} AS feature_name",
        "n_rows",
    )


def fit_encoder(df: DataFrame, columns: Sequence[str]) -> CategoricalEncoder:
    """Fit an encoder on all levels of the columns. Fails only if they are too large to collect."""
    level_counts = checkpoint_and_measure(_count_levels(df, columns))
    if not level_counts.is_small:
        raise TooManyLevelsError(
            f"the levels of {', '.join(columns)} take {level_counts.n_bytes} bytes"
        )
    levels = {name: [] for name in columns}
    for row in (
        level_counts.frame.coalesce(1)
        .sortWithinPartitions(*_level_sort_order())
        .collect()
    ):
        levels[columns[row.column_no]].append(row.level)
    return CategoricalEncoder(levels)


def encode_vectors(
    df: DataFrame,
    vocabulary_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_columns``, the one-hot indicators as a single array, and n_unseen.

    ``vocabulary_df`` comes from ``build_vocabulary``. Levels are looked up with joins, so the
    vocabulary is never collected and can be any size.
    """
    lookup = measure_size(
        vocabulary_df.selectExpr("struct(column_name, level) AS _level", "feature_no")
    )
    index_columns = [f"_place_{i}" for i in range(len(columns))]
    for index_column, name in zip(index_columns, columns, strict=True):
        join_key_expr = struct(
            {"column_name": literal(name), "level": f"string({quote(name)})"}
        )
        index_lookup = lookup.select("_level", f"feature_no AS {index_column}")
        df = lookup_join(
            df.withColumn("_level", expr(join_key_expr)),
            index_lookup,
            ["_level"],
            "left",
        )

    segments, offset_expr = [], "0"
    for index_column in index_columns:
        zeros_expr = (
            f"array_repeat(0D, coalesce({index_column} - 1 - {offset_expr}, 0))"
        )
        segments += [zeros_expr, f"array_repeat(1D, int({index_column} IS NOT NULL))"]
        offset_expr = f"coalesce({index_column}, {offset_expr})"
    segments.append(f"array_repeat(0D, {lookup.n_rows} - {offset_expr})")
    n_unseen_expr = " + ".join(
        f"int({index_column} IS NULL)" for index_column in index_columns
    )
    return df.select(
        *passthrough_columns,
        *to_named_columns(
            indicators=f"concat({', '.join(segments)})", n_unseen=n_unseen_expr
        ),
    )


def block_name(column_name: str) -> str | None:
    """Extract the input name from an indicator column name, or None if it has no separator."""
    prefix, separator, _ = column_name.partition(LEVEL_SEPARATOR)
    return prefix if separator else None


def get_baseline_columns(binary_columns: Iterable[str]) -> set[str]:
    """Return the first column of each multi-column block, which is implied by the others."""
    block_by_column = {name: block_name(name) for name in binary_columns}
    block_sizes = Counter(block_by_column.values())
    first_columns = {block: name for name, block in reversed(block_by_column.items())}
    return {
        name
        for block, name in first_columns.items()
        if block is not None and block_sizes[block] > 1
    }


def is_binary(name: str) -> str:
    """Return a SQL aggregate that checks whether the column contains only 0, 1, null and NaN."""
    value_expr = f"double({quote(name)})"
    return f"coalesce(bool_and({value_expr} = 0 OR {value_expr} = 1 OR isnan({value_expr})), true)"


def describe_indicator_blocks(df: DataFrame, key_column: str = ROW_ID) -> DataFrame:
    """Report whether each feature column is binary, its block, and whether it is the baseline."""
    column_stats = build_summary_rows(
        df,
        (
            {
                "name": literal(name),
                "binary": is_binary(name),
                "ones": f"count_if({quote(name)} = 1)",
            }
            for name in df.columns
            if name != key_column
        ),
    ).collect()
    baseline_columns = get_baseline_columns(
        row.name for row in column_stats if row.binary
    )
    return create_local_dataframe(
        df.sparkSession,
        (
            (
                name,
                ordinal,
                binary,
                block_name(name) if binary else None,
                name in baseline_columns,
                n_ones,
            )
            for ordinal, (name, binary, n_ones) in enumerate(column_stats, start=1)
        ),
        "column_name string, ordinal int, is_binary boolean, block_name string,"
        " is_baseline boolean, n_ones bigint",
    )
