"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from demandlab.llm import queries
from demandlab.llm.credentials import OwnershipConfig, redact_secrets, scan_secrets
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    read_input_rows,
    add_conflicting_columns,
)

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = {
    "assign": (
        f"""(?ai)({SECRET_KEY_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_reports_base_spans_and_live_secrets(spark, sample_dir, capsys):
    findings_df = queries.secret_findings(spark, sample_dir)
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
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == serialized_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert spans or not row.spans
    assert any(row.n_live for row in findings_by_id.values())


def test_spans_match_python_regex_on_random_and_long_texts(spark):
    fragments = "PassWord passwd toKen api_key apikey ſecret = : \" ' AKIA AKIAQQQQ0000 é 😀 x".split()
    fragments += [" ", "\n", "abcdef0123456789", "a1b2c3d4", "token=", "+/_.-"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        None,
        "",
        "😀 token=a1b2c3d4e5 " * 20_000,
        "f" * 1_000_000,
        "token" + " " * 500_000,
    ]
    findings_df = scan_secrets(create_documents_df(spark, enumerate(texts))).where(
        "kind != 'opaque'"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_base_spans(text)
    ]
    assert collect_sorted_rows(
        findings_df, "key.doc_id", "kind", "start", "end"
    ) == sorted(expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_verdict_depends_on_owner_and_repository_counts(spark):
    locations_by_text = {
        "token=Qm7v2Lx9Rt": [("ann", repository) for repository in range(30)],
        "token=Zp4k8Nw3Hs": [(owner, 0) for owner in ("ann", "bo", "cy", "di", None)],
        "token=Jd6c1Yb5Fe": [("ann", 0), ("ann", 0), ("bo", 0)],
        "token=Wg3t9Ku7Mz": [(owner, n) for owner in ("ann", "bo") for n in range(10)],
        "password=your_password_here": [("ann", 0)],
        "Bearer q8Zr2Vn6Xc4Lb7Tk1Md5Hw": [("ann", 0)],
        "integrity u3Fy9Pe5Sa1Gj8Dn2Rc6Kv": [("ann", 0), ("bo", 0)],
    }
    rows = [
        (100 * case_index + repository, text, owner)
        for case_index, (text, locations) in enumerate(locations_by_text.items())
        for owner, repository in locations
    ]
    findings_df = scan_secrets(
        create_documents_df(spark, rows), OwnershipConfig(repository="doc_id % 100")
    )
    findings_df = findings_df.selectExpr(
        "key.doc_id div 100", "kind", "n_owners", "n_repositories", "verdict"
    )
    assert collect_sorted_rows(findings_df.distinct()) == [
        (0, "assign", 1, 30, "live"),
        (1, "assign", 5, 5, "example"),
        (2, "assign", 2, 2, "shared"),
        (3, "assign", 2, 20, "example"),
        (4, "assign", 1, 1, "weak"),
        (5, "opaque", 1, 1, "live"),
    ]


def test_redaction_merges_overlapping_secrets_and_preserves_examples(spark):
    secret_text = f"😀 token = '{'0a1b2c3d' * 4}' end"
    example_rows = [(n, "secret: Tr0ub4dor99", f"site{n}") for n in range(10, 15)]
    unchanged_rows = [(2, None, None), (3, ""), (1, "no secrets"), *example_rows]
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [(None, secret_text), (1, secret_text), (1, secret_text), *unchanged_rows],
        )
    )
    redacted = "😀 token = '[SECRET]' end"
    expected_df = add_conflicting_columns(
        create_documents_df(
            spark, [(None, redacted), (1, redacted), (1, redacted), *unchanged_rows]
        )
    )
    assert collect_sorted_rows(redact_secrets(docs)) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(redact_secrets(docs.limit(0))) == []
