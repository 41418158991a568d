"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "  leading and trailing \n",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no break em space next\u0085line unit\x1fseparator",
    "日本語のテキスト、句読点。 😀👍🏽 é ퟿\U0010ffff",
    "nul\0inside and \\ back\\slash",
    "1234 5678 !!! ... $%&",
    "same same same same same same same",
]

# Strategy for lists of texts that mix tokenizer special cases with arbitrary characters.
_TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'<#aAZé9Σİ語😀\x1c\x85\xa0\u2028\u3000\u0301\u0338\u0558",
    *["  ", "\n\n", " the", "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "<|endof"],
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
    max_size=5,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key node other root row count score keep ids place piece segment tokens draw language content
    metadata good group digest pivots shard virtual_slot component_id _salt _draw _task _origin
""".split()


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ID, text and optional language and source."""
    return create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_rows(long_words: int = 300_000) -> list[tuple]:
    """Return the edge-case texts plus a multi-slice text, duplicate row, reused ID and null IDs."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (-7, generate_text("long", long_words))]
    return [
        *rows,
        rows[4],
        (3, "another text under a used id"),
        (None, "no id"),
        (None, None),
    ]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]
