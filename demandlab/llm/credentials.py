"""Detect secrets and classify them by the number of owners and repositories they appear in.

An example key from a tutorial appears under many owners, while a leaked key belongs to one. Each
candidate is therefore hashed, and the hashes are counted across the corpus. Only built-in
functions are used, and scan results never contain plaintext secrets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from demandlab.functions.sql import literal, to_named_columns
from demandlab.llm.frames import join_lookup, store
from demandlab.llm.spans import SpanRule, find_spans, replace_spans

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNED_VALUE = f"regexp_extract(match, {literal(_ASSIGNMENT)}, 2)"

# Always reported: secret assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT,
        test=f"length({_ASSIGNED_VALUE}) >= 8",
        hint="contains(text, '=') OR contains(text, ':')",
    ),
    SpanRule("access", "AKIA[A-Z0-9]{12,}", hint="contains(text, 'AKIA')"),
    SpanRule("hex", "[0-9a-f]{32,}"),
)

# Long tokens that mix uppercase, lowercase and digits. Reported only if classified as live.
_OPAQUE_TOKEN_RULE = SpanRule(
    "opaque",
    r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
    test="match RLIKE '[A-Z]' AND match RLIKE '[a-z]' AND regexp_count(match, '[0-9]+') >= 2",
    hint="text RLIKE '[0-9]'",
)

# Substrings that mark placeholder values in documentation.
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|123456"
_IS_LIKELY_LIVE = f"""NOT secret RLIKE {literal(_PLACEHOLDER)}
    AND secret RLIKE '.[0-9A-Z]' AND size(array_distinct(split(secret, ''))) >= 6"""

KINDS = (*(rule.kind for rule in BASE_RULES), _OPAQUE_TOKEN_RULE.kind)


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's owner and repository, and thresholds for example secrets.

    A secret is a widely copied example if it has at least ``example_owners`` owners, or at least
    two owners and ``example_repositories`` repositories. Repository names are scoped to their
    owner. Null is treated as a regular value.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 20


def scan_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return secret spans with ``secret_sha256``, owner and repository counts, and a ``verdict``.

    In order of precedence, the verdict is ``example`` if the secret is widely copied, ``weak`` if
    it does not look generated, ``live`` if it has one owner, or ``shared`` if it has a few. The
    secret itself spans ``secret_start`` to ``end``. Null and empty texts produce no spans, and
    rows with the same id and text are reported once.
    """
    ownership_struct = (
        f"struct({config.owner} AS owner, {config.repository} AS repository)"
    )
    candidates = store(
        find_spans(docs, [*BASE_RULES, _OPAQUE_TOKEN_RULE], ownership_struct)
        .withColumn("secret", expr(f"if(kind = 'assign', {_ASSIGNED_VALUE}, match)"))
        .selectExpr(
            "key",
            "kind",
            "start",
            "end",
            "end - length(secret) AS secret_start",
            "sha2(secret, 256) AS secret_sha256",
            f"{_IS_LIKELY_LIVE} AS looks_live",
            "carried.*",
        )
    ).frame
    counts = store(
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(*to_named_columns(n_owners="count(*)", n_repositories="sum(count)"))
    )
    verdict = f"""CASE
        WHEN n_owners >= {config.example_owners}
            OR n_owners > 1 AND n_repositories >= {config.example_repositories} THEN 'example'
        WHEN NOT looks_live THEN 'weak'
        WHEN n_owners = 1 THEN 'live'
        ELSE 'shared' END"""
    return (
        join_lookup(
            candidates.drop("owner", "repository").distinct(), counts, "secret_sha256"
        )
        .withColumn("verdict", expr(verdict))
        .where("kind != 'opaque' OR verdict = 'live'")
        .drop("looks_live")
    )


def redact_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace every detected secret with ``[SECRET]``, except those classified as examples."""
    secrets = scan_secrets(docs, config).where("verdict != 'example'")
    return replace_spans(
        docs, secrets.withColumn("start", col("secret_start")), "'[SECRET]'"
    )
