"""String helpers for building names and labels from null, empty or mixed-case columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    initcap,
    instr,
    lit,
    nullif,
    regexp_replace,
    replace,
    substr,
)

from pesoledger.functions import ColumnOrName, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null; whitespace-only strings are preserved."""
    return nullif(as_column(text), lit(""))


def text_or_default(value: ColumnOrName, default: str) -> Column:
    """Cast the value to a string, or return ``default`` if it is null or empty."""
    return coalesce(empty_to_null(as_column(value).cast("string")), lit(default))


def concat_null_as_empty(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate with a separator, treating nulls as empty strings instead of skipping them."""
    string_cols = (coalesce(as_column(part).cast("string"), lit("")) for part in parts)
    return concat_ws(separator, *string_cols)


def capitalised(text: ColumnOrName) -> Column:
    """Title-case each run of letters or digits: ``ana-luz o'neil`` becomes ``Ana-Luz O'Neil``.

    ``initcap`` only treats spaces as word boundaries, so a temporary ``"_ "`` marker is inserted
    after each non-space separator. An underscore in the input is itself a separator and gets its
    own marker, so removing the markers never removes original text.
    """
    marked = regexp_replace(text, r"[^\p{L}\p{N} ]", "$0_ ")
    return replace(initcap(marked), lit("_ "), lit(""))


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text after the first ``delimiter`` character, or all of it if there is none."""
    return substr(as_column(text), instr(text, delimiter) + 1)
