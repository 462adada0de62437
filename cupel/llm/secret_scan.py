"""Secret scanning backed by a trigram index.

Each rule's regex is compiled to a Boolean trigram query. The index postings identify the candidate
documents that satisfy the query, and the regex runs only on those. A rule with no required
trigrams, such as one for bare hex strings, runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cupel.llm.trigram_index import build_index, search_index
from cupel.llm.trigram_query import build_trigram_query, collect_trigrams

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags capture ``group`` of a ``pattern`` match if it has at least ``min_length`` characters.

    Patterns use Python syntax with ``re.ASCII``. Matches, including discarded ones, are leftmost and non-overlapping.
    The reported span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Credential assignments, access key ids and long hex strings.
CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        group=1,
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)

RULES = CORE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``text`` and secret ``spans`` for each row of ``docs``, in one pass without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. Spans are
    sorted by start, with ties broken by rule order. Spans of different kinds may overlap.

    Null text is treated as empty and has no spans. Long texts are not truncated. Each input row produces one
    output row, including duplicates and null ids, so empty input gives empty output. Other columns are ignored.
    """
    query_trigrams = {
        trigram
        for rule in rules
        for trigram in collect_trigrams(build_trigram_query(rule.pattern))
    }
    return search_secrets(build_index(docs, query_trigrams), rules)


def search_secrets(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Like :func:`find_secrets`, but search an existing index, which may predate the rules."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(text: str, rule_indices: list[int]) -> list[tuple[str, int, int]]:
        spans = []
        for rule_index in rule_indices:
            rule = rules[rule_index]
            for match in patterns[rule_index].finditer(text):
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                    spans.append(
                        (rule.kind, *match.span(0 if rule.whole_match else rule.group))
                    )
        return sorted(spans, key=lambda span: span[1])

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def verify_candidates(texts: pa.Array, candidate_for: pa.Array) -> pa.Array:
        rows = zip(texts, candidate_for.to_pylist(), strict=True)
        return pa.array(
            [
                find_spans(text.as_py(), indices) if indices else []
                for text, indices in rows
            ],
            _SPANS_TYPE,
        )

    candidates = search_index(
        index, [build_trigram_query(rule.pattern) for rule in rules]
    )
    return candidates.select(
        "doc_id", "text", verify_candidates("text", "candidate_for").alias("spans")
    )


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping spans in the text with a single ``mask``."""

    def mask_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        chunk = F.when(
            span["start"] >= acc["end"], F.concat(prefix, F.lit(mask))
        ).otherwise("")
        return F.struct(
            F.concat(acc["text"], chunk).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
