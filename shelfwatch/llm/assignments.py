"""A lexer that finds source code and configuration assignments anywhere in a text.

It is language-agnostic and recognizes the syntax that most languages share:

    name = "text"      "name": "text"     name: text       name := other + "text"
    name => 'text'     env["NAME"] = x    NAME=${OTHER}    name: str = "text"
    set_name("text")   define("NAME", x)  --name text      #define NAME "text"
    <name>text</name>  key="NAME" value="text"             scheme://user:text@host
    a, b = x, "text"   name = f(x) or "text"                Authorization: Bearer text

A value may span lines: in brackets, between triple quotes, or as an indented block after ``|`` or
``>``. Lexing takes linear time: an escaped quote never opens a string, so the scan for a closing
quote never goes past the point where the next string of the same kind could start.
"""

import heapq
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_SPACING_PATTERN = r"[ \t]*+"
_OPERATOR_PATTERN = r"(?::=|=>|<-|\+=|=(?!=)|:(?![:/]))"
_TYPE_ANNOTATION_PATTERN = rf":{_SPACING_PATTERN}[A-Za-z_&][\w.\[\]?]*+[ \t]++(?==)"

_TARGET_RE = re.compile(
    rf"""
      ^{_SPACING_PATTERN}(?:(?:const|let|local|var)[ \t]++)?[(\[]?(?P<names>{_NAME_PATTERN}(?:{_SPACING_PATTERN},{_SPACING_PATTERN}{_NAME_PATTERN})++)
      [)\]]?{_SPACING_PATTERN}:?=(?![=>]){_SPACING_PATTERN}[(\[]?
    | \#define[ \t]++(?P<macro>{_NAME_PATTERN})[ \t]++
    | <(?P<element>{_NAME_PATTERN})>
    | \({_SPACING_PATTERN}["'](?P<key>{_NAME_PATTERN})["']{_SPACING_PATTERN},{_SPACING_PATTERN}
    | (?<![\w-])--(?P<option>{_NAME_PATTERN})(?:=|[ \t]++(?!-))
    | (?<![\w.-])(?P<name>{_NAME_PATTERN})
      (?: (?P<call>\()(?={_SPACING_PATTERN}["'][^"'\n]*+["']{_SPACING_PATTERN}\))
        | ["']?\]?{_SPACING_PATTERN}(?:{_TYPE_ANNOTATION_PATTERN})?(?P<operator>{_OPERATOR_PATTERN})
      ){_SPACING_PATTERN}
    """,
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_OPERAND_RE = re.compile(
    r"""
      [bfru]{0,2}(?<!\\)(?P<fence>"{3}|'{3})(?P<fenced>(?s:.*?))(?P=fence)
    | [bfru]{0,2}(?<!\\)(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;()\[\]{}<>&])++)(?![(\[])
    """,
    re.VERBOSE,
)
_BLOCK_SCALAR_RE = re.compile(
    rf"[|>][+-]?{_SPACING_PATTERN}\r?\n(?P<lines>(?P<indent>[ \t]++).*+(?:[\r\n]++(?P=indent).*+)*+)"
)
_TRIMMED_LINE_RE = re.compile(r"\S(?:.*\S)?")
_LABEL_RE = re.compile(rf"(?P<name>{_NAME_PATTERN})(?:</{_NAME_PATTERN}>)?\W*+")
_URL_PASSWORD_RE = re.compile(r"""://[^\s"'`:/@]*+:(?P<password>[^\s"'`/@]++)@""")
_FALLBACK_OPERATOR_PATTERN = r"(?:\bor\b|\|\||\?[?:])"
_CONCAT_RE = re.compile(
    rf"{_SPACING_PATTERN}(?:\+|\.\.?|{_FALLBACK_OPERATOR_PATTERN})\s*+(?=[\w$\"'`])|{_SPACING_PATTERN}(?=[\"'])"
)
_BRACKETED_CONCAT_RE = re.compile(
    rf"\s*+(?:(?:\+|{_FALLBACK_OPERATOR_PATTERN})\s*+|(?=[bfru]{{0,2}}[\"']))"
)
_COMMA_RE = re.compile(rf"{_SPACING_PATTERN},\s*+")
# Optional value prefix: an opening bracket, a lookup with a fallback operator, or an auth scheme.
_VALUE_PREFIX_RE = re.compile(
    rf"""
    (?P<bracket>\(\s*+)?
    (?: [\w.$]++(?:\([^()\n]*+\)|\[[^\[\]\n]*+\]){_SPACING_PATTERN}{_FALLBACK_OPERATOR_PATTERN}{_SPACING_PATTERN}(?=["'`])
      | (?:Basic|Bearer|Token)[ \t]++(?=[\w$])
    )?
    """,
    re.VERBOSE,
)
_VARIABLE_REFERENCE_RE = re.compile(r"\$?\{(\w++)\}|\$(\w++)|%\((\w++)\)s")


class Literal(NamedTuple):
    """The span of a literal in the text, excluding the quotes if it is ``quoted``."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A ``name``, its assigned ``literals``, and indices of earlier assignments it ``reads``."""

    name: str
    literals: list[Literal]
    reads: list[int]


class _Binding(NamedTuple):
    """A name at text offset ``place`` and its ``operands``, which may be variable references."""

    place: int
    name: str
    operands: list[Literal]
    appends: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in order, resolving each variable reference to its latest assignment."""
    assignments: list[Assignment] = []
    latest_index: dict[str, int] = {}
    for _, name, operands, appends in heapq.merge(
        _merge_key_value_bindings(text, _iter_bindings(text)), _iter_url_passwords(text)
    ):
        literals = []
        reads = [latest_index[name]] if appends and name in latest_index else []
        for operand in operands:
            value = text[operand.start : operand.end]
            if not operand.quoted and value in latest_index:
                reads.append(latest_index[value])
                continue
            if references := _VARIABLE_REFERENCE_RE.findall(value):
                reads += [
                    latest_index[ref]
                    for ref in map("".join, references)
                    if ref in latest_index
                ]
                value = _VARIABLE_REFERENCE_RE.sub("", value)
            if value:
                literals.append(operand)
        latest_index[name] = len(assignments)
        assignments.append(Assignment(name, literals, reads))
    return assignments


def _iter_bindings(text: str) -> Iterator[_Binding]:
    """Yield the bindings of each assignment target, rescanning quoted values for nested ones.

    Nested bindings are limited to one operand, so no text is scanned more than a few times.
    """
    position = value_end = 0
    while target := _TARGET_RE.search(text, position):
        position = target.end()
        for binding in _parse_target_bindings(
            text, target, is_nested=target.start() < value_end
        ):
            yield binding
            for _, end, quoted in binding.operands:
                position = position if quoted else end
                value_end = max(value_end, end)


def _parse_target_bindings(
    text: str, target: re.Match[str], is_nested: bool
) -> list[_Binding]:
    """Parse a target's binding, or one per name for a multiple assignment with enough values."""
    operands, position = _parse_value(text, target.end(), is_nested)
    if name := target["name"]:
        return [_Binding(target.start(), name, operands, target["operator"] == "+=")]
    name_groups = target.group("names", "key", "option", "macro", "element")
    names = _COMMA_RE.split(next(filter(None, name_groups)))
    values = [operands]
    while len(values) < len(names) and (comma := _COMMA_RE.match(text, position)):
        if _TARGET_RE.match(text, comma.end()):
            break
        operands, position = _parse_value(text, comma.end(), is_nested)
        values.append(operands)
    if len(values) < len(names):
        names = names[-1:]
    return [
        _Binding(target.start(), name, operands)
        for name, operands in zip(names, values)
    ]


def _parse_value(
    text: str, position: int, is_nested: bool
) -> tuple[list[Literal], int]:
    """Return the block scalar lines or concatenated operands at ``position`` and the end offset."""
    if not is_nested and (block := _BLOCK_SCALAR_RE.match(text, position)):
        return list(_iter_line_literals(text, *block.span("lines"))), block.end()
    prefix = _VALUE_PREFIX_RE.match(text, position)
    operands = []
    concat_re = _BRACKETED_CONCAT_RE if prefix["bracket"] else _CONCAT_RE
    position = prefix.end()
    while operand := _OPERAND_RE.match(text, position):
        if operand["fence"]:
            operands += _iter_line_literals(text, *operand.span("fenced"))
        else:
            group = "bare" if operand["bare"] else "quoted"
            operands.append(Literal(*operand.span(group), group == "quoted"))
        if is_nested or not (concat_match := concat_re.match(text, operand.end())):
            return operands, operand.end()
        position = concat_match.end()
    return operands, position


def _iter_line_literals(text: str, start: int, end: int) -> Iterator[Literal]:
    return (
        Literal(*line.span(), True)
        for line in _TRIMMED_LINE_RE.finditer(text, start, end)
    )


def _merge_key_value_bindings(
    text: str, bindings: Iterable[_Binding]
) -> Iterator[_Binding]:
    """Yield bindings, merging ``name: X`` or ``key: X`` followed by ``value: Y`` into ``X: Y``."""
    previous = None
    for binding in bindings:
        if (
            previous
            and binding.name.lower() == "value"
            and (name := _extract_label(text, previous, binding))
        ):
            binding = binding._replace(place=previous.place, name=name)
        elif previous:
            yield previous
        previous = binding
    if previous:
        yield previous


def _extract_label(
    text: str, key_binding: _Binding, value_binding: _Binding
) -> str | None:
    """Return the name in ``key_binding`` if no other word separates it from ``value_binding``."""
    if key_binding.name.lower() not in ("name", "key") or not key_binding.operands:
        return None
    label = _LABEL_RE.fullmatch(
        text, key_binding.operands[0].start, value_binding.place
    )
    return label and label["name"]


def _iter_url_passwords(text: str) -> Iterator[_Binding]:
    """Yield a binding for each password embedded in a URL."""
    for match in _URL_PASSWORD_RE.finditer(text):
        yield _Binding(
            match.start(), "url password", [Literal(*match.span("password"), False)]
        )
