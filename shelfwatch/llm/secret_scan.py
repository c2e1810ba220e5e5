"""Credential detection using regex rules and analysis of assignments to sensitive names."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.assignments import Assignment, parse_assignments
from shelfwatch.llm.batches import matches_regex, sliced_udf, text_or_empty
from shelfwatch.llm.spans import (
    SPANS_SCHEMA,
    DetectionRule,
    Span,
    find_rule_spans,
    filter_uncovered_spans,
)

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    DetectionRule(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
        lambda match: len(match[2]) >= 8,
    ),
    DetectionRule("access", re.compile(r"AKIA[A-Z0-9]{12,}")),
    DetectionRule("hex", re.compile(r"[0-9a-f]{32,}")),
)
RULE_KINDS = tuple(rule.kind for rule in RULES)

# Patterns for parts of a snake_case name, weighted by how strongly they indicate a credential.
SENSITIVE_NAMES = {
    r"[a-z]*(password|passwd|passphrase|secret)s?": 1.0,
    r"(api|access|private|signing|encryption|master|auth|license)_?key": 1.0,
    r"[a-z]*token|credentials?|pwd": 0.9,
    r"pass|auth|authorization|bearer": 0.7,
    r"key|salt": 0.55,
}
# Matching names hold credential metadata or non-secret keys rather than a credential.
_METADATA_SUFFIX_RE = re.compile(
    r"_(name|id|path|file|dir|url|uri|endpoint|type|length|size|count|field|label|hint|prompt"
    r"|message|header|policy|env)$|(^|_)(public|primary|foreign|sort|partition|cache)_key"
)
_PLACEHOLDER_RE = re.compile(
    r"change_?me|placeholder|redacted|dummy|your[_ -]|x{5}|\*{3}|^<.*>$|^\{\{.*\}\}$",
    re.IGNORECASE,
)
_WORD_OR_VARIABLE_RE = re.compile(r"(?:[^\W\d]|[.-])++[!?:]*")
_WORD_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")
_CHARACTER_CLASSES = (
    frozenset(string.ascii_lowercase),
    frozenset(string.ascii_uppercase),
    frozenset(string.digits),
    frozenset(string.punctuation) - frozenset("_-.,:/"),
)
MIN_SECRET_LENGTH = 6

# Every rule, sensitive name and URL credential matches this, so other texts skip the full scan.
_SECRET_PREFILTER_PATTERN = r"(?i:pass|pwd|secret|token|key|credential|auth|bearer|salt)|AKIA|[0-9a-f]{32}|://[^\s/]*@"


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``spans`` column of the credentials found in each ``text``, sorted by start.

    Regex matches take their kind from :data:`RULES`. The kind ``literal`` marks other constants
    that flow into a sensitive name, directly or through variables, concatenation or interpolation,
    where the name's weight times the value's randomness score is at least ``min_score``.

    Null or empty texts have no spans. Each row is scanned independently and in full, with no shuffle.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_secret_spans(texts[index].as_py(), min_score) if is_candidate else []
            for index, is_candidate in enumerate(
                matches_regex(texts, _SECRET_PREFILTER_PATTERN)
            )
        ]
        return pa.array(spans_per_text, pa.list_(span_type))

    return docs.withColumn(
        "spans", sliced_udf(scan_batch, SPANS_SCHEMA)(text_or_empty("text"))
    )


def find_secret_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return the credential spans in one text, sorted by start and then by rule order."""
    rule_spans = list(find_rule_spans(text, RULES))
    literal_spans = filter_uncovered_spans(
        sorted(set(_find_sensitive_literals(text, min_score))), rule_spans, len(text)
    )
    return sorted(rule_spans + literal_spans, key=lambda span: span[1])


def name_weight(name: str) -> float:
    """Score from 0 to 1 how likely a name (``dbPassword``, ``AWS_SECRET``) is to hold a secret."""
    snake_name = _WORD_BOUNDARY_RE.sub("_", name).strip("_").lower()
    if _METADATA_SUFFIX_RE.search(snake_name):
        return 0.0
    weights = SENSITIVE_NAMES.items()
    return max(
        weight * bool(re.search(f"(^|_)({pattern})($|_)", snake_name))
        for pattern, weight in weights
    )


def randomness_score(char_counts: Counter[str]) -> float:
    """Score from 0 to 1 how random a value looks, based on its entropy and character classes."""
    length = char_counts.total()
    if length < MIN_SECRET_LENGTH:
        return 0.0
    entropy_bits = sum(
        count * math.log2(length / count) for count in char_counts.values()
    )
    num_classes = sum(
        not char_class.isdisjoint(char_counts) for char_class in _CHARACTER_CLASSES
    )
    score = 0.7 * min(1.0, entropy_bits / 48) + 0.1 * min(3, num_classes)
    is_phrase = char_counts[" "] > max(1, length / 20)
    return score / 2 if is_phrase else score


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Span]:
    """Propagate constants forwards, then trace sensitive assignments back to their literals."""
    assignments = parse_assignments(text)
    weights = {
        name: name_weight(name)
        for name in {assignment.name for assignment in assignments}
    }
    # The randomness score is at most 1, so a name weighted below min_score can never qualify.
    if all(weight < min_score for weight in weights.values()):
        return
    char_counts_by_index: list[Counter[str]] = []
    for assignment in assignments:
        char_counts = Counter(
            "".join(
                text[start:end] for start, end in _iter_constant_spans(text, assignment)
            )
        )
        # Use a union, not a sum, so repeated self-concatenation can't grow the counts exponentially.
        for source_index in assignment.reads:
            char_counts |= char_counts_by_index[source_index]
        char_counts_by_index.append(char_counts)
    tainted_indices: set[int] = set()
    for index, assignment in reversed(list(enumerate(assignments))):
        score = weights[assignment.name] * randomness_score(char_counts_by_index[index])
        if index in tainted_indices or score >= min_score:
            tainted_indices.update(assignment.reads)
            yield from (
                ("literal", start, end)
                for start, end in _iter_constant_spans(text, assignment)
            )


def _iter_constant_spans(
    text: str, assignment: Assignment
) -> Iterator[tuple[int, int]]:
    """Yield literal spans, skipping placeholders and unquoted words (prose or variable names)."""
    for start, end, is_quoted in assignment.literals:
        value = text[start:end]
        if not _PLACEHOLDER_RE.search(value) and (
            is_quoted or not _WORD_OR_VARIABLE_RE.fullmatch(value)
        ):
            yield start, end
