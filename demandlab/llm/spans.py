"""Finding, listing and rewriting spans of text with built-in functions only.

A table of spans has a document's ``key``, and a ``kind``, ``start`` and ``end`` in code points
from 0, the end excluded. All steps take time in proportion to a text, however many spans it has.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from demandlab.functions.sql import any_of, array, literal, literal_at
from demandlab.llm.frames import (
    DOC_KEY,
    TEXT,
    join_lookup,
    let,
    store,
    unnest_row,
    nest_row,
)

# Reaching a position in UTF-8 means walking there, so long texts are cut into pages first.
_PAGE = 1024


class SpanRule(NamedTuple):
    """Leftmost, non-overlapping matches of ``pattern`` are spans if they pass ``test``.

    ``test`` is a condition on ``match``. ``hint`` is a cheap condition on ``text`` that holds
    wherever there is such a span.
    """

    kind: str
    pattern: str
    test: str = "true"
    hint: str | None = None


def has_match(rules: Sequence[SpanRule]) -> str:
    """A condition on ``text`` that holds wherever one of the rules finds a span."""
    return any_of(
        f"({rule.hint or 'true'}) AND text RLIKE {literal(rule.pattern)}"
        for rule in rules
    )


def _matches(text: str, pattern: str) -> str:
    """Each ``match`` of a pattern, with the ``stride`` from the end of the last to its own."""
    found = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    both = (
        "(match, gap) -> struct(match AS match, length(gap) + length(match) AS stride)"
    )
    paired = f"zip_with({found}, split({text}, {literal(pattern)}), {both})"
    return f"filter({paired}, found -> found.match IS NOT NULL)"


def find_spans(
    docs: DataFrame, rules: Sequence[SpanRule], carry: str = "0"
) -> DataFrame:
    """The spans of all ``rules``, each with the text of its ``match``.

    Rows that agree in id, text and the expression ``carry`` are reported once, with that value
    as ``carried`` and their number as ``copies``.
    """

    def hits(number: int, rule: SpanRule) -> str:
        hint = rule.hint or f"text RLIKE {literal(rule.pattern)}"
        hit = f"struct({number} AS rule, n AS n, found.match AS match, found.stride AS stride)"
        numbered = f"transform({_matches('text', rule.pattern)}, (found, n) -> {hit})"
        return f"if({hint}, {numbered}, array())"

    all_hits = f"flatten({array(hits(*numbered) for numbered in enumerate(rules))})"
    tests = " ".join(
        f"WHEN {number} THEN {rule.test}" for number, rule in enumerate(rules)
    )
    return (
        docs.selectExpr(f"{DOC_KEY} AS key", f"{carry} AS carried", f"{TEXT} AS text")
        .selectExpr("key", "carried", f"inline({all_hits})")
        .groupBy("key", "carried", "rule", "n", "match", "stride")
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", "sum(stride) OVER (PARTITION BY key, carried, rule ORDER BY n) AS end"
        )
        .where(f"CASE rule {tests} END")
        .selectExpr(
            "key",
            f"{literal_at((rule.kind for rule in rules), 'rule')} AS kind",
            "end - length(match) AS start",
            "end",
            "match",
            "carried",
            "copies",
        )
    )


def with_spans(docs: DataFrame, spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Add each document's distinct ``spans`` as an array, by start and then as ``kinds`` lists."""
    rank = f"array_position({array(map(literal, kinds))}, kind) AS rank"
    gathered = store(
        spans.groupBy("key").agg(
            expr(f"sort_array(collect_set(struct(start, {rank}, end, kind))) AS found")
        )
    )
    joined = join_lookup(nest_row(docs, f"{DOC_KEY} AS key"), gathered, "key", "left")
    span = "struct(span.kind AS kind, span.start AS start, span.end AS end)"
    listed = f"coalesce(transform(found, span -> {span}), array()) AS spans"
    return unnest_row(joined.selectExpr("row", listed), ["spans"])


def with_paged_text(text: str, body: str) -> str:
    """``body``, in which ``excerpt`` reads from ``text``."""
    return let("pages", f"regexp_extract_all({text}, '(?s).{{1,{_PAGE}}}', 0)", body)


def paged_substring(start: str, end: str) -> str:
    """The part of a ``paged`` text from ``start`` to ``end``, as far as the text reaches."""
    length = f"int(greatest(({end}) - ({start}), 0))"
    near = (
        f"slice(pages, int(({start}) div {_PAGE} + 1), int({length} div {_PAGE} + 2))"
    )
    return f"substring(array_join({near}, ''), int(({start}) % {_PAGE} + 1), {length})"


def replace_spans(docs: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """The documents with each span replaced by an expression of its ``kind``, ``start``, ``end``.

    A span inside an earlier or longer one is passed over, and one that reaches beyond it is
    replaced from there on. Texts without spans, null ones included, stay as they are.
    """
    earlier = "ORDER BY start, end DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    edits = store(
        spans.selectExpr(
            "*", f"coalesce(max(end) OVER (PARTITION BY key {earlier}), 0) AS done"
        )
        .where("end > done")
        .withColumn("start", greatest("start", "done"))
        .groupBy("key")
        .agg(
            expr(
                f"sort_array(collect_list(struct(done, start, {replacement} AS new))) AS edits"
            ),
            F.max("end").alias("rest"),
        )
    )
    parts = f"transform(edits, edit -> {paged_substring('edit.done', 'edit.start')} || edit.new)"
    edited = with_paged_text(
        "row.text", f"array_join({parts}, '') || substring(row.text, int(rest + 1))"
    )
    joined = join_lookup(nest_row(docs, f"{DOC_KEY} AS key"), edits, "key", "left")
    text = expr(f"if(edits IS NULL, row.text, {edited})")
    return unnest_row(joined.withColumn("row", col("row").withField("text", text)))
