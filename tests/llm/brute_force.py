"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def format_spans(spans: Sequence[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def _spans(text: str | None, rules: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_spans(text: str | None) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 8,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
    }
    return _spans(text, rules)


def find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_card_number(match: re.Match) -> bool:
        luhn_digits = [
            d * 2 if i % 2 else d for i, d in enumerate(extract_digits(match)[::-1])
        ]
        return (
            14 <= len(luhn_digits) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_digits) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return _spans(text, rules)


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: Sequence[int], max_distance: int = 3) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component.

    Edges come from an all-pairs Hamming distance comparison.
    """
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for start in range(len(values)):
        stack = [start] if labels[start] < 0 else []
        while stack:
            is_neighbour = (
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            )
            unvisited = np.flatnonzero(is_neighbour & (labels < 0))
            labels[unvisited] = start
            stack += unvisited.tolist()
    return labels.tolist()


def word_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }
