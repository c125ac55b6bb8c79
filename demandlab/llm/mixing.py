"""Upsample and downsample corpus sources to reach their target share of the word count."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from demandlab.functions.sql import literal, to_named_columns, literal_at
from demandlab.llm.frames import WORD_COUNT, join_lookup, store, unnest_row, nest_row
from demandlab.operators.joins import SizedDataFrame
from demandlab.operators.ranking import number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and a ``source_size`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    _validate_weights([*weights.values(), default])
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    _validate_weights(weights)
    weight_expr = literal_at(map(float, weights), f"int((turn - 1) % {len(weights)})")

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "turn")
        return numbered.withColumn("weight", expr(weight_expr)).drop("turn")

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be given, finite and not negative")


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``volume`` times the corpus size across sources by weight.

    Each source is capped at ``max_rate`` times its own size, and any excess is redistributed.
    """

    weighting: Weighting
    volume: float = 1.0
    max_rate: float = 2.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig, size: str = WORD_COUNT) -> DataFrame:
    """Add ``size``, the per-source ``source_size``, ``target`` and ``rate``, and ``copies``.

    Each document gets floor(rate) copies, plus one if a hash of its id is below the fractional part
    of the rate. Sampling is therefore deterministic, and rows with the same id and source get the
    same number of copies. ``size`` is a SQL expression that defaults to the word count; null counts
    as 0. A null source is treated as its own source. A source of size 0 has rate 0.
    """
    sized_docs = nest_row(
        docs,
        "struct(source) AS origin",
        f"coalesce(bigint({size}), 0) AS size",
        "doc_id",
    )
    source_sizes = store(
        sized_docs.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    sources = store(
        config.weighting(source_sizes.frame), total="coalesce(sum(source_size), 0)"
    )
    max_rate = literal(float(config.max_rate))
    target_expr = f"least(weight * {literal(_size_per_weight(sources, config))}, source_size * {max_rate})"
    targets = sources.select(
        "struct(source) AS origin", "source_size", f"{target_expr} AS target"
    )
    uniform_hash = f"shiftrightunsigned(xxhash64({literal(config.seed)}, doc_id), 11) / {literal(2.0**53)}"
    plan = (
        join_lookup(sized_docs, targets, "origin")
        .selectExpr(
            "*",
            f"least(coalesce(try_divide(target, source_size), 0), {max_rate}) AS rate",
        )
        .selectExpr(
            "*", f"floor(rate) + int({uniform_hash} < rate - floor(rate)) AS copies"
        )
    )
    return unnest_row(plan, ["size", "source_size", "target", "rate", "copies"])


def mix_sources(
    docs: DataFrame, config: MixConfig, size: str = WORD_COUNT
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged the number of times set by ``plan_mix``."""
    plan = plan_mix(
        nest_row(docs, "doc_id", "source", f"{size} AS size"), config, "size"
    )
    return unnest_row(plan.selectExpr("row", "explode(array_repeat(0, int(copies)))"))


def _size_per_weight(sources: SizedDataFrame, config: MixConfig) -> float:
    """Return the size per unit of weight after redistributing the excess from capped sources.

    Each iteration runs one aggregation, since there may be too many sources to collect.
    """
    budget = config.volume * sources.figures["total"]
    unit_size = 0.0
    cap = f"source_size * {literal(float(config.max_rate))}"
    while True:
        is_capped = f"weight * {literal(unit_size)} >= {cap}"
        capped_size, uncapped_weight = sources.frame.agg(
            *to_named_columns(
                taken=f"sum(if({is_capped}, {cap}, 0))",
                open=f"sum(if({is_capped}, 0, weight))",
            )
        ).first()
        if not uncapped_weight or (budget - capped_size) / uncapped_weight <= unit_size:
            return unit_size
        unit_size = (budget - capped_size) / uncapped_weight
