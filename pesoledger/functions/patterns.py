"""Case-insensitive, full-string matching with SQL ``LIKE`` patterns."""

import re
import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_like, upper

from pesoledger.functions import ColumnOrName

# The characters between two ``%`` wildcards, with None for each ``_`` wildcard.
PatternSegment = tuple[str | None, ...]


@dataclass(frozen=True)
class LikePattern:
    """A pattern where ``%`` matches any substring and ``_`` one code point, including newlines.

    Text and pattern are compared in upper case; accents and whitespace are significant.
    """

    stretches: tuple[PatternSegment, ...]

    @classmethod
    def parse(cls, pattern: str, escape: str | None = None) -> Self:
        """Parse a pattern; ``escape`` escapes a wildcard or itself and is a literal elsewhere."""
        if escape is not None and len(escape) != 1:
            raise ValueError(f"escape must be one character, got {escape!r}")
        escape_regex = f"{re.escape(escape)}[%_{re.escape(escape)}]|" if escape else ""
        segments = [[]]
        for token in re.findall(f"{escape_regex}.", pattern, re.DOTALL):
            if token == "%":
                segments.append([])
            else:
                segments[-1].append(None if token == "_" else token[-1])
        return cls(tuple(map(tuple, segments)))

    def matches(self, text: ColumnOrName) -> Column:
        """Test if the entire text matches; return null for null text and false for empty text."""
        return self.matches_upper(upper(text))

    def matches_upper(self, text: Column) -> Column:
        """Like ``matches``, for text that is already upper case.

        A byte search for the longest literal filters out most rows. The regex then uses atomic
        groups to fix each segment at its earliest position, which cannot miss a match. Spark's
        ``LIKE`` backtracks, so each ``%`` multiplies its worst-case time by the text length.
        """
        first, *rest = map(_segment_to_regex, self.stretches)
        regex_parts = [lit(r"(?s)\A(?=.)"), first]
        for middle in rest[:-1]:
            regex_parts += [lit("(?>.*?"), middle, lit(")")]
        for last in rest[-1:]:
            regex_parts += [lit(".*"), last]
        matches_regex = regexp_like(text, concat(*regex_parts, lit(r"\z")))
        return text.contains(upper(lit(self._longest_literal()))) & matches_regex

    def _longest_literal(self) -> str:
        literals = [""]
        for segment in self.stretches:
            for char in (*segment, None):
                if char is None:
                    literals.append("")
                else:
                    literals[-1] += char
        return max(literals, key=len)


def _segment_to_regex(stretch: PatternSegment) -> Column:
    """Convert a segment to a regex, upper-cased in Spark to use the same case rules as the text."""
    regex_parts = (
        "." if char is None else f"\\{char}" if char in string.punctuation else char
        for char in stretch
    )
    return upper(lit("".join(regex_parts)))
