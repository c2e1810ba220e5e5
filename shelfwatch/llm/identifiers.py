"""PII detection patterns: exact rules for four identifier types, plus a generic candidate pattern."""

import re

from shelfwatch.llm.spans import (
    DetectionRule,
    Span,
    find_rule_spans,
    filter_uncovered_spans,
)

MIN_DIGITS = 6

# Every identifier contains an at sign, four dot-separated numbers, or MIN_DIGITS digits with no
# whole word between them. Years, counts and prices in ordinary prose match none of these.
_NEXT_DIGIT_PATTERN = r"[^\s0-9,:;]*+[\x20().-]*+[^\s0-9,:;]*+[0-9]"
PII_PREFILTER_PATTERN = rf"[0-9@](?:(?<=@)|(?:\.[0-9]++){{3}}|(?:{_NEXT_DIGIT_PATTERN}){{{MIN_DIGITS - 1}}})"

# Size of the context window on each side of an identifier, in characters.
CONTEXT_CHARS = 80

_NON_DIGIT_RE = re.compile(r"[^0-9]")


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def _is_ip_address(match: re.Match[str]) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match["whole"]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match[str]) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _compile_linear_pattern(prefix: str, suffix: str) -> re.Pattern[str]:
    """Compile a linear-time regex that captures ``prefix`` plus ``suffix`` as the group ``whole``.

    A match that fails at the start of the prefix also fails at every later position in it, so a
    fallback alternative consumes the prefix alone to avoid rescanning it.
    """
    return re.compile(f"(?P<whole>(?>{prefix}){suffix})|{prefix}")


RULES = (
    DetectionRule(
        "email",
        _compile_linear_pattern(
            r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
        ),
        lambda match: match["whole"],
    ),
    DetectionRule(
        "ip",
        _compile_linear_pattern(r"[0-9]+", r"(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        _is_ip_address,
    ),
    DetectionRule("card", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    DetectionRule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
)
RULE_KINDS = tuple(rule.kind for rule in RULES)

# Matches a token containing a digit or an at sign, plus any trailing digit groups.
_CANDIDATE_RE = re.compile(
    r"""(?<![\w@.+/-]) (?: \([0-9]{2,4}\)\x20? )? (?=[\w.+/-]*?[0-9@])
        [+@]?\w++ (?: [@.+/-]\w++ | \x20\([0-9]{2,4}\) | \x20[0-9]{2,}+\b )*+""",
    re.VERBOSE,
)
_DATE_OR_AMOUNT_RE = re.compile(
    r"\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|\d+\.\d\d?"
)
_CONTEXT_TOKEN_RE = re.compile(r"[^\W\d_]+|\d+|[:#=]")


def find_mentions(text: str) -> list[Span]:
    """Return the spans matched by the rules, plus other candidate identifiers with an empty kind."""
    rules = RULES if "@" in text else [rule for rule in RULES if rule.kind != "email"]
    rule_spans = list(find_rule_spans(text, rules))
    candidates = (
        ("", *match.span())
        for match in _CANDIDATE_RE.finditer(text)
        if ("@" in match[0] or len(_extract_digits(match[0])) >= MIN_DIGITS)
        and not _DATE_OR_AMOUNT_RE.fullmatch(match[0])
    )
    return rule_spans + filter_uncovered_spans(candidates, rule_spans, len(text))


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span on the same line, such as ``reach me at _``."""
    before = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    left_tokens, right_tokens = (
        [
            "0" if token.isdigit() else token
            for token in _CONTEXT_TOKEN_RE.findall(context.lower())
        ]
        for context in (before, after)
    )
    return [
        " ".join(
            [
                *left_tokens[len(left_tokens) - num_left :],
                "_",
                *right_tokens[:num_right],
            ]
        )
        for num_left, num_right in ((2, 0), (3, 0), (1, 2))
        if num_left <= len(left_tokens) and num_right <= len(right_tokens)
    ]
