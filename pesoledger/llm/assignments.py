"""Extraction of assignments from source code and configuration embedded anywhere in a text.

One lexer handles all languages, since a document may mix several with prose. It tags each token
with a one-character kind, and the grammar is two regexes over the string of those kinds. Comments
are parsed as code, and so are the contents of string literals, which may be connection strings.
"""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

# Token kinds: s string, w type or conversion, d directive, g lookup, m setter, f flag, n name, e
# assignment, a append, j concatenation, x other. Brackets and delimiters are their own kind.
_TOKEN = re.compile(
    r"""
      (?P<s> (?<!\w) [rbfuRBFU]{0,2}
        (?: "{3} (?:[^"\\]++|\\.|"(?!""))*+ "{3} | '{3} (?:[^'\\]++|\\.|'(?!''))*+ '{3}
          | " (?:[^"\\\n]++|\\.)*+ " | ' (?:[^'\\\n]++|\\.)*+ ' | ` (?:[^`\\]++|\\.)*+ `
          | \\" [^"\\\n]*+ \\" ))
    | (?P<w> (?:str|[Ss]tring|bytes|Final|Optional|SecretStr|atob|(?:base64\.)?b64decode)\b )
    | (?P<d> (?:\#define|ENV|ARG|setenv)\b )
    | (?P<g> (?:\w++\.)*+ (?:get|[Gg]etenv|getProperty|fetch) (?=\() )
    | (?P<m> (?:\w++\.)*+ (?:set|with)[A-Z_]\w*+ (?=\() )
    | (?P<f> --[A-Za-z][\w-]*+ )
    | (?P<n> [$@]? [^\W\d]\w*+ (?:[.-]\w++)*+ )
    | (?P<e> [:?]= | => | =(?!=) | <- )
    | (?P<a> [+.]= )
    | (?P<j> \+ | \|\| | \?\? )
    | (?P<x> \w++(?:\.\w++)*+ | [=!<>]=+ | :[:/]+ | \\. | [^\s:()\[\],.<>] )
    | [:()\[\],.<>\n]
    """,
    re.VERBOSE | re.DOTALL,
)

# The left-hand side of an assignment; the matching group captures the name token.
_TARGET = re.compile(
    r"""
      (n) (?: :?x?w(?:\[w\])? | \[x?\] ) e  # name: str =, name[] =
    | ([nsf]) \]? [ea:]                     # name =, "name":, table["name"] =
    | \( (s) , (?=[sn])                     # define("name",
    | (m) \(                                # setName(
    | < (n) >                               # <name>
    | d (n) (?!e)                           # ENV name
    | (f) (?=[snx])                         # --name
    """,
    re.VERBOSE,
)

# Strings, names and lookups with a default, optionally converted, concatenated or adjacent.
_TERM_PATTERN = r"(?:\(\n?s(?:\n?s)++|(?:w?\(\n?)*+(?:g\(s(?:,[sn])?|[sn]))\)*+"
_EXPRESSION = re.compile(rf"{_TERM_PATTERN}(?:(?:\n?j\n?|\.){_TERM_PATTERN}|s)*+")

# An unquoted value, terminated by whitespace, a bracket or the next URL query parameter.
_UNQUOTED_VALUE = re.compile(
    r"""(?:\$\{[\w.-]++\}|%\([\w.]++\)s|(?![?&]\w++=)[^\s"'`,;<>()\[\]{}])*+"""
)

# A placeholder inside a literal: ${name}, {{ name }}, {name}, #{name}, %(name)s or $name.
_INTERPOLATED = re.compile(
    r"[$#]?\{\{? ?([\w.-]++) ?\}\}?|%\(([\w.]++)\)s|\$(?P<plain>\w++)"
)

_OPENING_QUOTE = re.compile(r"""[A-Za-z]*("{3}|'{3}|\\"|.)""")


class Literal(NamedTuple):
    """The span of a literal in the text, excluding any surrounding quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A name and the parts of its value: literals and references to other assigned names."""

    name: str
    parts: list[Literal | str]


class _Binding(NamedTuple):
    """An unresolved assignment, its value parsed both as a list of terms and as unquoted text."""

    bare: re.Match
    name: str
    terms: list[re.Match]
    appends: bool


def parse_assignments(text: str) -> list[Assignment]:
    """Return the text's assignments in order, omitting call results and unresolved references."""
    bindings = sorted(
        _parse_bindings(text, 0, len(text)), key=lambda binding: binding.bare.start()
    )
    names = {binding.name for binding in bindings}
    assignments = []
    for binding in bindings:
        name = binding.name
        parts = list(_parse_value(binding, names))
        # A setting may be split across two assignments: name="timeout" value="30".
        match name.lower(), assignments[-1:]:
            case "value", [
                Assignment("name" | "key" | "Name" | "Key", [Literal(start, end)])
            ]:
                name = text[start:end]
        assignments.append(
            Assignment(name, [name, *parts] if binding.appends else parts)
        )
    return assignments


def _parse_bindings(text: str, start: int, end: int) -> Iterator[_Binding]:
    tokens = list(_TOKEN.finditer(text, start, end))
    kinds = "".join(
        "j" if token[0] == "or" else token.lastgroup or token[0] for token in tokens
    )
    consumed_end = start
    for target in _TARGET.finditer(kinds):
        name_token, value_index = tokens[target.start(target.lastindex)], target.end()
        if value_index == len(tokens) or name_token.end() < consumed_end:
            continue
        expression = _EXPRESSION.match(kinds, value_index)
        terms = [
            tokens[i]
            for i in range(value_index, expression.end() if expression else value_index)
            if kinds[i] in "sn" and not kinds.endswith("g(", 0, i)
        ]
        unquoted = _UNQUOTED_VALUE.match(text, tokens[value_index].start(), end)
        consumed_end = unquoted.end()
        name = (
            text[slice(*_unquoted_span(name_token))]
            if name_token.lastgroup == "s"
            else name_token[0].lstrip("$@")
        )
        yield _Binding(unquoted, name, terms, kinds[value_index - 1] == "a")
    for token in tokens:
        if token.lastgroup == "s":
            yield from _parse_bindings(text, *_unquoted_span(token))


def _parse_value(binding: _Binding, names: Collection[str]) -> Iterator[Literal | str]:
    unquoted, text = binding.bare, binding.bare.string
    resolvable = [
        term
        for term in binding.terms
        if term.lastgroup == "s" or _resolve_reference(term[0], names)
    ]
    if resolvable and unquoted.end() <= binding.terms[-1].end():
        for term in resolvable:
            if term.lastgroup == "s":
                yield from _split_interpolated(
                    text, Literal(*_unquoted_span(term), True), names
                )
            else:
                yield _resolve_reference(term[0], names)
    elif not text.startswith(("(", "["), unquoted.end()):
        yield from _split_interpolated(text, Literal(*unquoted.span(), False), names)


def _split_interpolated(
    text: str, literal: Literal, names: Collection[str]
) -> Iterator[Literal | str]:
    start = literal.start
    for placeholder in _INTERPOLATED.finditer(text, literal.start, literal.end):
        name = _resolve_reference(placeholder[placeholder.lastindex], names)
        if name or not placeholder["plain"]:
            if start < placeholder.start():
                yield literal._replace(start=start, end=placeholder.start())
            if name:
                yield name
            start = placeholder.end()
    if start < literal.end:
        yield literal._replace(start=start)


def _resolve_reference(reference: str, names: Collection[str]) -> str | None:
    """Resolve a reference to an assigned name; ``Config.NAME`` may match a class-level ``NAME``."""
    reference = reference.lstrip("$@")
    return next(
        (name for name in (reference, reference.rpartition(".")[2]) if name in names),
        None,
    )


def _unquoted_span(string_token: re.Match) -> tuple[int, int]:
    opening_quote = _OPENING_QUOTE.match(string_token.string, *string_token.span())
    return opening_quote.end(), string_token.end() - len(opening_quote[1])
