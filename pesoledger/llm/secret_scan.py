"""Detect and redact credentials in text.

Three regexes match the simplest forms. The scanner also parses assignments in any source code or
configuration and applies constant propagation: a literal is a secret if it is part of a value that
flows to a sensitive name and looks like a credential. This detects passwords with any characters,
under any naming convention, including those concatenated from harmless-looking parts.

Each text is scanned in full, independently and in linear time, so no shuffle is needed.
"""

import re
from collections import deque
from collections.abc import Iterator
from enum import Flag, auto
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_type

from pesoledger.llm.assignments import Assignment, Literal, parse_assignments
from pesoledger.llm.workers import apply_text_udf

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_PATTERNS)

# A literal is either assigned directly to a sensitive name or propagated to it through other names.
SCORED_KINDS = ("literal", "propagated")

MIN_SCORE = 0.5
MIN_VALUE_LENGTH = 6

# Credential keywords by sensitivity score, matched against names normalised _like_this_. Longer
# keywords also match as a suffix, as in PGPASSWORD.
_SENSITIVE_WORDS_BY_SCORE = {
    1.0: "(pass_?(word|wd|phrase)|secrets?|credentials?|_pwd"
    "|(api|access|private|secret|signing|encryption|master)_?key)_",
    0.7: "(token|authorization|bearer|_auth|_pass)_",
    0.52: "(signature|cookie|_key|_salt)_",
}

# Prefilter that matches any text containing a sensitive name, regardless of word separators.
_ANY_SENSITIVE_WORD = "(?i)" + re.sub(
    r"_\??", "", "|".join(_SENSITIVE_WORDS_BY_SCORE.values())
)

# Names with these suffixes describe a credential rather than hold one, as in password_file.
_DESCRIPTIVE_WORDS = frozenset(
    """algorithm count dir endpoint env error expiry field file format header hint id label len
    length message method name path pattern policy prefix prompt regex size timeout ttl type uri url
    user username""".split()
)

# Placeholders, and references to a value stored elsewhere.
_PLACEHOLDER = re.compile(
    r"""(?i: none | null | nil | true | false | undefined | todo | x{4,} | \*+ | \.{3,}
        | (?:change|replace)[_ -]?(?:me|it|this) | (?:your|example|dummy|placeholder)(?:[_ -].*)?
        | \W?redacted\W? | \[secret\] | <[^<>]*> | \$\w+ | %\w+%? | \w+://[^@]* )
    | [~.]*/[a-z0-9_./-]+""",
    re.VERBOSE,
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_LABEL = re.compile(r"[A-Za-z_ .:-]+")


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. Scored kinds include the target ``name``."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


_SECRETS_TYPE = pa.list_(
    pa.struct(
        zip(
            Secret._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.float64()],
        )
    )
)


class _Trait(Flag):
    LOWER = auto()
    UPPER = auto()
    DIGIT = auto()
    SYMBOL = auto()
    # The value contains whitespace or is unquoted, so it may be prose.
    WORDY = auto()


_TRAIT_PATTERNS = {
    _Trait.LOWER: re.compile(r"[^\W\dA-Z_]"),
    _Trait.UPPER: re.compile(r"[A-Z]"),
    _Trait.DIGIT: re.compile(r"\d"),
    _Trait.SYMBOL: re.compile(r"[#$%&*+=@^~]|[!?]\w"),
    _Trait.WORDY: re.compile(r"\s"),
}


def find_secrets(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    output_col: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an array of secrets to each row: ``kind``, ``start``, ``end``, ``name`` and ``score``.

    Secrets are sorted by start and then by kind, regex matches first, and may overlap. Null or
    empty text has no secrets, and duplicate rows get identical results. An existing ``output_col``
    is replaced, and other columns pass through.

    By default, a span covers only the secret. With ``whole_matches``, regex spans cover the full
    match, so an ``assign`` span starts at its keyword.
    """
    scan = partial(_scan_texts, min_score, whole_matches=whole_matches)
    return docs.withColumn(
        output_col,
        apply_text_udf(docs.sparkSession, scan, from_arrow_type(_SECRETS_TYPE)),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets with ``mask``, merging adjacent or overlapping spans. Null text stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = []
        for text, secrets in zip(
            texts.to_pylist(), _scan_texts(min_score, texts).to_pylist()
        ):
            segments, cursor = [], 0
            for secret in secrets:
                if secret["start"] > cursor or not segments:
                    segments.append(text[cursor : secret["start"]])
                cursor = max(cursor, secret["end"])
            redacted.append(mask.join([*segments, text[cursor:]]))
        return pa.array(redacted, pa.string())

    masked = apply_text_udf(docs.sparkSession, redact, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name suggests a credential, in any naming convention."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS or "public" in words:
        return 0.0
    normalised = f"_{'_'.join(words)}_"
    scores = (
        score
        for score, pattern in _SENSITIVE_WORDS_BY_SCORE.items()
        if re.search(pattern, normalised)
    )
    return next(scores, 0.0)


def find_assigned_secrets(text: str, min_score: float = MIN_SCORE) -> Iterator[Secret]:
    """Yield literals that flow to a sensitive name in a value scoring at least ``min_score``."""
    assignments = parse_assignments(text)
    literals = [
        [part for part in assignment.parts if _may_be_secret(text, part)]
        for assignment in assignments
    ]
    dependencies = _resolve_dependencies(assignments)

    # Constant folding tracks only length and traits, since a value can double in size at each step.
    lengths = [sum(end - start for start, end, _ in parts) for parts in literals]
    traits = [_detect_traits(text, parts) for parts in literals]
    for index, sources in enumerate(dependencies):
        for source in sources:
            lengths[index] = min(lengths[index] + lengths[source], len(text))
            traits[index] |= traits[source]
    scores = [
        round(score_name_sensitivity(assignment.name) * _score_plausibility(*value), 4)
        for assignment, value in zip(assignments, zip(lengths, traits))
    ]

    targets = [
        index for index, score in enumerate(scores) if score > 0 and score >= min_score
    ]
    visited, seen_spans = set(targets), set()
    for target in sorted(targets, key=scores.__getitem__, reverse=True):
        queue = deque([target])
        while queue:
            index = queue.popleft()
            for start, end, _ in literals[index]:
                if (start, end) not in seen_spans:
                    seen_spans.add((start, end))
                    kind = SCORED_KINDS[index != target]
                    yield Secret(
                        kind, start, end, assignments[target].name, scores[target]
                    )
            queue += set(dependencies[index]) - visited
            visited.update(dependencies[index])


def _scan_texts(
    min_score: float, texts: pa.Array, whole_matches: bool = False
) -> pa.Array:
    """Scan texts, prefiltering in Arrow so Python only handles regex or sensitive keyword hits."""

    def find_matching_rows(pattern: str) -> Iterator[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(rows.to_pylist(), texts.take(rows).to_pylist())

    results = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, text in find_matching_rows(pattern):
            results[row] += [
                Secret(kind, *match.span(0 if whole_matches else match.lastindex))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    for row, text in find_matching_rows(_ANY_SENSITIVE_WORD):
        results[row] += sorted(find_assigned_secrets(text, min_score))
    return pa.array(
        [sorted(secrets, key=lambda secret: secret.start) for secrets in results],
        _SECRETS_TYPE,
    )


def _resolve_dependencies(assignments: list[Assignment]) -> list[list[int]]:
    """Return the indices of the assignments that each assignment depends on.

    A name resolves to its latest preceding assignment, falling back to its first literal-only one.
    """
    constants = (
        (assignment.name, index)
        for index, assignment in enumerate(assignments)
        if all(isinstance(part, Literal) for part in assignment.parts)
    )
    scope = dict(reversed(list(constants)))
    dependencies = []
    for index, (name, parts) in enumerate(assignments):
        dependencies.append([scope[part] for part in parts if part in scope])
        scope[name] = index
    return dependencies


def _may_be_secret(text: str, part: Literal | str) -> bool:
    """Reject names, placeholders, and labels such as ``DB_PASSWORD`` or ``Enter your password``."""
    if not isinstance(part, Literal):
        return False
    value = text[part.start : part.end]
    return not (
        _PLACEHOLDER.fullmatch(value)
        or (_LABEL.fullmatch(value) and score_name_sensitivity(value))
    )


def _detect_traits(text: str, literals: list[Literal]) -> _Trait:
    traits = _Trait(0)
    for start, end, quoted in literals:
        for trait, pattern in _TRAIT_PATTERNS.items():
            if pattern.search(text, start, end) or (
                trait is _Trait.WORDY and not quoted
            ):
                traits |= trait
    return traits


def _score_plausibility(length: int, traits: _Trait) -> float:
    """Score from 0 to 1 how much a value resembles a credential, by length and character mix."""
    is_prose = _Trait.WORDY in traits and not traits & (_Trait.DIGIT | _Trait.SYMBOL)
    if length < MIN_VALUE_LENGTH or is_prose:
        return 0.0
    return min(0.5 + 0.1 * len(traits & ~_Trait.WORDY) + length / 100, 1.0)
