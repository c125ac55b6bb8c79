"""Detect personal data (PII) and the terms that could re-identify it after redaction.

A protected entity c has information content log(N / n(c)), where n is the document frequency. A
term t reveals log(N n(c, t) / (n(c) n(t))) of it. This is their pointwise mutual information, where
n(c, t) counts the documents that contain both, at any distance. The ratio of the two is the term's
disclosure score; at 1, the term never occurs without c. (Sánchez and Batet, "C-sanitized: A Privacy
Model for Document Redaction and Sanitization", 2016.)

All counts cover the whole corpus, and only built-in Spark functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from demandlab.functions.sql import literal, to_named_columns
from demandlab.llm.frames import DOC_KEY, TEXT, join_lookup, let, store
from demandlab.llm.spans import SpanRule, find_spans, has_match, replace_spans
from demandlab.operators.joins import SizedDataFrame

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}+"
_WORD_CLASS = """CASE WHEN match RLIKE '[0-9]' THEN '[NUMBER]'
    WHEN match != lower(match) THEN '[NAME]' ELSE '[WORD]' END"""

_DIGITS = "regexp_replace(match, '[^0-9]', '')"
_LUHN_CHECK = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, value) -> total + value % 10 + int(value >= 10)) % 10 = 0"""

# Possessive quantifiers and lookbehinds give the same matches as the plain patterns, but in linear
# time and without recursion, which would overflow the stack on a long run of digits or dots.
BASE_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    SpanRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        test="forall(split(match, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
        hint="text RLIKE '[0-9][.][0-9]'",
    ),
    SpanRule(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        test=f"if(length({_DIGITS}) <= 19, {_LUHN_CHECK}, false)",
    ),
    SpanRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        test=f"length({_DIGITS}) BETWEEN 10 AND 15",
        hint="contains(text, '+')",
    ),
)

KINDS = (*(rule.kind for rule in BASE_RULES), "name", "generalised", "removed")


@dataclass(frozen=True)
class PrivacyPolicy:
    """Redaction settings. E-mail and IP addresses and card and phone numbers are always protected.

    ``names`` are also protected, matched case-insensitively as whole words. A term is generalised
    if its disclosure score is at least ``generalise_at``. It is removed if the score is at least
    ``remove_at`` and it co-occurs with the entity in at least ``min_texts`` distinct texts. In
    fewer texts a rare word may co-occur with an entity by chance, so it is only generalised:
    masked with a placeholder that preserves its position and word class.
    """

    names: tuple[str, ...] = ()
    min_texts: int = 2
    generalise_at: float = 0.9
    remove_at: float = 0.99

    @property
    def rules(self) -> tuple[SpanRule, ...]:
        """The rules that detect protected entities."""
        names_pattern = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        name_rule = SpanRule(
            "name", f"(?iu)(?<!{_LETTER})(?:{names_pattern})(?!{_LETTER})"
        )
        return (*BASE_RULES, name_rule) if names_pattern else BASE_RULES


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the spans of protected entities and of high-disclosure terms in the same documents.

    Each span has a ``disclosure`` score and the ``substitute`` that ``sanitise`` replaces it with.
    Documents with no entity, including null and empty ones, have no spans. Rows with the same id
    and text are all counted but reported once. Disclosure thresholds are inclusive.
    """
    # Texts with no match only contribute to the counts and are never joined or shuffled.
    candidate_docs = store(
        docs.select("doc_id", "text").where(has_match(policy.rules))
    ).frame
    mentions = store(
        find_spans(candidate_docs, policy.rules).selectExpr(
            "key", "kind", "start", "end", "copies", f"{_entity_digest()} AS entity"
        )
    ).frame
    n_docs = docs.count()
    threshold = literal(float(policy.generalise_at))
    pairs = store(
        _candidate_pairs(docs, candidate_docs, mentions, n_docs, threshold)
    ).frame
    sensitive_pairs = store(
        _compute_disclosure_scores(pairs, n_docs).where(f"disclosure >= {threshold}")
    )
    should_remove = f"disclosure >= {literal(float(policy.remove_at))} AND n_texts >= {policy.min_texts}"
    sensitive_terms = store(
        join_lookup(pairs, sensitive_pairs, "pair")
        .groupBy("key", "pair.term")
        .agg(
            *to_named_columns(
                disclosure="max(disclosure)", removed=f"bool_or({should_remove})"
            )
        )
        .groupBy("key")
        .agg(
            *to_named_columns(
                terms="sort_array(collect_list(struct(term, disclosure, removed)))"
            )
        )
    )
    term_spans = _find_term_spans(candidate_docs, sensitive_terms).selectExpr(
        "key",
        "if(removed, 'removed', 'generalised') AS kind",
        "start",
        "end",
        "disclosure",
        f"if(removed, '', {_WORD_CLASS}) AS substitute",
    )
    entity_spans = mentions.selectExpr(
        "key",
        "kind",
        "start",
        "end",
        "1D AS disclosure",
        "'[' || upper(kind) || ']' AS substitute",
    )
    return _union_uncovered_terms(entity_spans, term_spans)


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Replace each protected entity with a placeholder for its kind, such as ``[EMAIL]``.

    High-disclosure terms are removed, or generalised to ``[NUMBER]``, ``[NAME]`` or ``[WORD]``.
    """
    return replace_spans(docs, find_personal_data(docs, policy), "substitute")


def _entity_digest() -> str:
    """Build a SQL expression that hashes a normalised entity, so formatting variants match."""
    normalised = f"if(kind IN ('card', 'phone'), {_DIGITS}, lower(match))"
    return f"unhex(left(sha2(kind || ':' || {normalised}, 256), 32))"


def _group_entities_by_document(mentions: DataFrame) -> SizedDataFrame:
    """Collect each document's ``entities``, each as a document-set hash (``holders``) and count.

    Entities that occur in the same set of documents score equally against every term, so they are
    merged. A directory of addresses found nowhere else thus costs no more than a single address.
    """
    doc_entities = mentions.select("key", "copies", "entity").distinct()
    entity_aggs = to_named_columns(
        holders="bit_xor(xxhash64(key))", n_entity="sum(copies)"
    )
    with_stats = join_lookup(
        doc_entities, store(doc_entities.groupBy("entity").agg(*entity_aggs)), "entity"
    )
    doc_aggs = to_named_columns(entities="collect_set(struct(holders, n_entity))")
    return store(
        with_stats.groupBy("key").agg(*doc_aggs),
        most="max(array_max(entities.n_entity))",
    )


def _candidate_pairs(
    docs: DataFrame,
    candidate_docs: DataFrame,
    mentions: DataFrame,
    n_docs: int,
    threshold: str,
) -> DataFrame:
    """Return, per row, each entity-term ``pair`` in the full text that could reach ``threshold``.

    A pair's co-occurrence count is bounded by each member's count among the candidate documents.
    Pairs below the threshold even at that upper bound are pruned early, without affecting results.
    """
    doc_terms = candidate_docs.selectExpr(f"{DOC_KEY} AS key", "text").selectExpr(
        "key", _distinct_terms()
    )
    entities = _group_entities_by_document(mentions)

    def can_reach_threshold(n_entity: str) -> str:
        return f"{_disclosure_score(f'least({n_entity}, n_suspects)', n_entity, n_docs)} >= {threshold}"

    # A term's upper bound peaks at the feasible entity count closest to the term's own count.
    closest_count = (
        f"least({min(entities.figures['most'] or 1, n_docs - 1)}L, n_suspects)"
    )
    terms = store(
        _document_frequencies(docs, doc_terms).where(can_reach_threshold(closest_count))
    )
    entity_expr = f"explode(filter(entities, held -> {can_reach_threshold('held.n_entity')})) AS entity"
    return (
        join_lookup(join_lookup(doc_terms, terms, "term"), entities, "key")
        .selectExpr("key", "term", "n_term", entity_expr)
        .selectExpr(
            "key", "struct(entity.holders, term) AS pair", "entity.n_entity", "n_term"
        )
    )


def _find_term_spans(docs: DataFrame, sensitive_terms: SizedDataFrame) -> DataFrame:
    """Return a span for every occurrence of a document's sensitive ``terms``.

    Other words only contribute to the ``stride`` between matches and are never shuffled.
    """
    word_entries = f"transform(words, (word, n) -> struct(n AS n, {_binary_search_term('word')} AS entry))"
    word_indices = "sequence(coalesce(get(hits, i - 1).n + 1, 0), hit.n)"
    stride = f"aggregate({word_indices}, 0L, (total, n) -> total + length(gaps[n]) + length(words[n]))"
    match_struct = f"struct(hit.n AS n, hit.entry AS entry, words[hit.n] AS match, {stride} AS stride)"
    matches = f"transform(hits, (hit, i) -> {match_struct})"
    matches = let(
        "hits", f"filter({word_entries}, hit -> hit.entry IS NOT NULL)", matches
    )
    matches = let("gaps", f"split(text, {literal(_TERM)})", matches)
    matches = let("words", f"regexp_extract_all(text, {literal(_TERM)}, 0)", matches)
    return (
        join_lookup(
            docs.selectExpr(f"{DOC_KEY} AS key", "text"), sensitive_terms, "key"
        )
        .selectExpr("key", f"inline({matches})")
        .repartition("key")
        .distinct()
        .selectExpr("*", "sum(stride) OVER (PARTITION BY key ORDER BY n) AS end")
        .selectExpr("key", "end - length(match) AS start", "end", "match", "entry.*")
    )


def _binary_search_term(word: str) -> str:
    """Build a SQL expression for a word's entry in the sorted ``terms`` array, or null if absent.

    Use binary search because Spark map lookups are linear scans.
    """
    probe_index = "place + shiftleft(1, bit)"
    step = f"(place, bit) -> if(get(terms, {probe_index}).term <= sought, {probe_index}, place)"
    finish = "place -> if(terms[place].term = sought, terms[place], NULL)"
    search = f"aggregate(sequence(int(log2(size(terms))), 0), 0, {step}, {finish})"
    return let("sought", _term_hash(word), search)


def _union_uncovered_terms(entity_spans: DataFrame, term_spans: DataFrame) -> DataFrame:
    """Union the entity spans with the term spans that are not contained in an entity span."""
    spans = entity_spans.selectExpr("*", "true AS is_entity").unionByName(
        term_spans.selectExpr("*", "false AS is_entity")
    )
    covered_end = (
        "max(if(is_entity, end, 0)) OVER (PARTITION BY key ORDER BY start) AS covered"
    )
    retained_spans = spans.selectExpr("*", covered_end).where(
        "is_entity OR end > covered"
    )
    return retained_spans.select(entity_spans.columns)


def _term_hash(term: str) -> str:
    return f"xxhash64(lower({term}))"


def _distinct_terms() -> str:
    """Build a SQL generator that emits each distinct ``term`` hash in the full text."""
    words = f"regexp_extract_all({TEXT}, {literal(_TERM)}, 0)"
    return f"explode(array_distinct(transform({words}, word -> {_term_hash('word')}))) AS term"


def _disclosure_score(n_both: str, n_entity: str, n_docs: int) -> str:
    """Build a SQL expression for the fraction of an entity's information that a term reveals.

    The term's document frequency is read from the ``n_term`` column.
    """
    # An entity that occurs in every document carries no information to disclose.
    return (
        f"coalesce(1 + try_divide(ln({n_both} / n_term), ln({n_docs} / {n_entity})), 0)"
    )


def _compute_disclosure_scores(pairs: DataFrame, n_docs: int) -> DataFrame:
    """Compute the ``disclosure`` score and distinct text count for each entity-term ``pair``."""
    return (
        pairs.groupBy("pair", "n_entity", "n_term")
        .agg(
            *to_named_columns(
                n_both="count(*)", n_texts="count(DISTINCT key.text_hash)"
            )
        )
        .selectExpr(
            "pair",
            "n_texts",
            f"{_disclosure_score('n_both', 'n_entity', n_docs)} AS disclosure",
        )
    )


def _document_frequencies(docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return each candidate ``term``'s document frequency in the candidates and in the corpus."""
    candidate_counts = doc_terms.groupBy("term").agg(
        *to_named_columns(n_suspects="count(*)")
    )
    corpus_counts = (
        docs.selectExpr(_distinct_terms())
        .groupBy("term")
        .agg(*to_named_columns(n_term="count(*)"))
    )
    # Both sides have one row per term, so no extra scan of the texts is needed to detect skew.
    return corpus_counts.join(candidate_counts, "term")
