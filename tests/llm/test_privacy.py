"""Tests for PII detection and disclosure risk. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from demandlab.llm import queries
from demandlab.llm.privacy import (
    BASE_RULES,
    PrivacyPolicy,
    find_personal_data,
    sanitise,
)
from demandlab.llm.spans import find_spans
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    read_input_rows,
    add_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_reports_base_spans_and_no_findings_for_clean_texts(
    spark, sample_dir, capsys
):
    findings_df = queries.personal_data_findings(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(findings_df, capsys))
    findings_by_id = {row.doc_id: row for row in findings_df.collect()}
    for document in read_input_rows(sample_dir, "documents"):
        spans, row = (
            find_base_spans(document["text"]),
            findings_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans)
            == serialized_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert spans or not row.spans


def test_spans_match_python_regex_on_random_texts(spark):
    fragments = "@ . . - + _ ( ) a b.c@d.e 😀 1 25 255 256 007 .1.2 +4 4242 99999999999 ٣".split()
    rng = random.Random(0)
    texts = ["".join(rng.choices([*fragments, " "], k=40)) for _ in range(3000)]
    spans_df = find_spans(create_documents_df(spark, enumerate(texts)), BASE_RULES)
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_base_spans(text)
    ]
    assert {kind for _, kind, *_ in expected} == set(PATTERNS)
    assert collect_sorted_rows(
        spans_df, "key.doc_id", "kind", "start", "end"
    ) == sorted(expected)


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    n = 300_000
    texts = ["1 " * n, "a" * n + "@", "a@b" + ".c" * n, "1" * n + ".1", "+1" + " " * n]
    texts.append(" ".join(f"user{number}@example.com says" for number in range(10_000)))
    grouped_findings = find_personal_data(
        create_documents_df(spark, enumerate(texts))
    ).groupBy("key.doc_id", "kind")
    expected = [(2, "email", 1), (5, "email", 10_000), (5, "generalised", 10_000)]
    assert collect_sorted_rows(grouped_findings.count()) == expected


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_terms_are_generalised_or_removed_by_disclosure_score(spark):
    padding = "and " * 30
    texts = [
        "Write to the oboist of Zelmore: kim@example.com today",
        "the Oboist in zelmore is KIM@example.com",
        f"oboist from Zelmore, kim@example.com {padding} oboist",
        "Zelmore has a harbour",
        "a lone zither and lee@example.org",
        "a lone zither and lee@example.org",
        *(f"the {padding} {number}" for number in range(94)),
    ]
    docs = create_documents_df(spark, enumerate(texts))
    findings_df = find_personal_data(docs).where("key.doc_id = 0")
    partial_disclosure = math.log(100 * 3 / (3 * 4)) / math.log(100 / 3)
    assert collect_sorted_rows(findings_df, "start", "end", "kind", "disclosure") == [
        (0, 5, "generalised", 1),
        (6, 8, "generalised", 1),
        (13, 19, "removed", 1),
        (20, 22, "generalised", 1),
        (23, 30, "generalised", pytest.approx(partial_disclosure)),
        (32, 47, "email", 1),
        (48, 53, "generalised", 1),
    ]
    assert [
        text for _, text in collect_sorted_rows(sanitise(docs), "doc_id", "text")
    ] == [
        "[NAME] [WORD] the  [WORD] [NAME]: [EMAIL] [WORD]",
        "the  [WORD] [WORD] [WORD] [EMAIL]",
        f" [WORD] [NAME], [EMAIL] {padding} ",
        texts[3],
        *["a [WORD] [WORD] and [EMAIL]"] * 2,
        *texts[6:],
    ]


def test_quasi_identifier_is_removed_regardless_of_distance_to_entity(spark):
    padding = "and " * 60
    sensitive_texts = [
        f"Quillon {padding} 10.0.0.{n} kim@example.com" for n in range(3)
    ]
    background_texts = [f"and 10.0.0.{n % 3}" for n in range(60)]
    actual = collect_sorted_rows(
        sanitise(
            create_documents_df(spark, enumerate(sensitive_texts + background_texts))
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [f" {padding} [IP] [EMAIL]"] * 3 + [
        "and [IP]"
    ] * 60


def test_name_cooccurring_only_with_single_occurrence_email_is_generalised(spark):
    texts = ["ask Quillon at kim@example.com", *["ask at the desk"] * 9]
    actual = collect_sorted_rows(
        sanitise(create_documents_df(spark, enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual] == ["ask [NAME] at [EMAIL]", *texts[1:]]


def find_term_spans(texts: list[str]) -> list[tuple]:
    """Return quasi-identifier spans by scoring every entity-term pair in each text."""
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    entities = [
        {text[start:end] for _, start, end in find_base_spans(text)} for text in texts
    ]
    spans = []
    for doc_id, text in enumerate(texts):
        for word in re.finditer(r"\w+", text):
            if any(
                start <= word.start() < end for _, start, end in find_base_spans(text)
            ):
                continue
            scores = []
            for entity in entities[doc_id]:
                entity_doc_ids = {
                    n
                    for n, doc_entities in enumerate(entities)
                    if entity in doc_entities
                }
                term_doc_ids = {
                    n for n, doc_terms in enumerate(terms) if word[0] in doc_terms
                }
                inverse_frequency, shared_doc_ids = (
                    len(texts) / len(entity_doc_ids),
                    entity_doc_ids & term_doc_ids,
                )
                score = math.log(
                    inverse_frequency * len(shared_doc_ids) / len(term_doc_ids),
                    inverse_frequency,
                )
                scores.append((score, len({texts[n] for n in shared_doc_ids})))
            if (score := max(scores, default=[0])[0]) >= 0.9:
                kind = (
                    "removed"
                    if any(s >= 0.99 and n > 1 for s, n in scores)
                    else "generalised"
                )
                spans.append((doc_id, *word.span(), kind, pytest.approx(score)))
    return spans


def test_quasi_identifiers_match_brute_force(spark):
    rng, texts = random.Random(0), []
    for _ in range(300):
        person_ids = rng.sample(range(40), rng.choice([0, 0, 0, 0, 1, 3]))
        words = [f"p{n}@example.com 10.0.0.{n}" for n in person_ids]
        words += [
            f"{prefix}{n}" for n in person_ids for prefix in "pqr" if rng.random() < 0.7
        ]
        words += [f"r{rng.randrange(200)}", f"w{rng.randrange(400)}", "-" * 120]
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:30]
    expected = find_term_spans(texts)
    assert {span[3] for span in expected} == {"generalised", "removed"}
    findings_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    terms_df = findings_df.where("kind IN ('generalised', 'removed')")
    assert (
        collect_sorted_rows(
            terms_df, "key.doc_id", "start", "end", "kind", "disclosure"
        )
        == expected
    )


def test_redacts_policy_names_and_handles_edge_case_rows(spark):
    text = "😀" * 2000 + " Call ZOË (Ames) on +1 555 010 0199, not Zoëlle."
    unchanged_rows = [(2, None, None), (3, ""), (1, "nothing")]
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [(None, text), (1, text), (1, text), *unchanged_rows]
        )
    )
    redacted = "😀" * 2000 + " [NAME] [NAME] [WORD] [PHONE], [WORD] [NAME]."
    expected_df = add_conflicting_columns(
        create_documents_df(
            spark, [(None, redacted), (1, redacted), (1, redacted), *unchanged_rows]
        )
    )
    policy = PrivacyPolicy(names=("Zoë", "Zoë (Ames)"))
    assert collect_sorted_rows(sanitise(docs, policy)) == collect_sorted_rows(
        expected_df
    )
    names_df = find_personal_data(docs, policy).where("kind = 'name'")
    assert collect_sorted_rows(names_df, "key.doc_id", "start", "end") == [
        (None, 2006, 2016),
        (1, 2006, 2016),
    ]
    assert collect_sorted_rows(sanitise(docs.limit(0))) == []
