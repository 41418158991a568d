"""Test LIKE pattern matching against a recursive reference implementation."""

import random
import time
from functools import cache

import pytest

from pesoledger.functions.patterns import LikePattern
from tests.support import create_df, get_physical_plan, values


def matches_pattern(text, pattern, escape):
    tokens, remaining = [], pattern
    while remaining:
        is_escaped = remaining[0] == escape and remaining[1:2] in ("%", "_", escape)
        char = remaining[is_escaped]
        remaining = remaining[1 + is_escaped :]
        tokens += [(char,)] if char in "%_" and not is_escaped else char.upper()
    text = text.upper()

    @cache
    def matches_from(text_idx, token_idx):
        if token_idx == len(tokens):
            return text_idx == len(text)
        if tokens[token_idx] == ("%",):
            return any(
                matches_from(next_idx, token_idx + 1)
                for next_idx in range(text_idx, len(text) + 1)
            )
        char_matches = text_idx < len(text) and tokens[token_idx] in (
            ("_",),
            text[text_idx],
        )
        return char_matches and matches_from(text_idx + 1, token_idx + 1)

    return bool(text) and matches_from(0, 0)


@pytest.mark.parametrize("escape", [None, "!", "\\", "a"])
def test_random_patterns_match_reference_implementation(spark, escape):
    rng = random.Random(str(escape))

    def generate_strings(alphabet, count):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(count)
        ]

    texts = generate_strings("aaAAb%_!\\.\nß😀", 1500)
    patterns = generate_strings("aaB%%%%___!\\.\nsß😀", 60)
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        *(LikePattern.parse(pattern, escape).matches("text") for pattern in patterns)
    )
    expected = [
        tuple(matches_pattern(text, pattern, escape) for pattern in patterns)
        for text in texts
    ]
    assert result_df.collect() == expected
    assert sum(map(sum, expected)) > 3000


@pytest.mark.parametrize(
    ("pattern", "fitting", "others"),
    [
        ("%a!%é%", ["xA%Éy"], ["abé", "a%e"]),
        (
            "zapat_ %",
            ["ZAPATA ", "zapat😀 rojo", "zapat\n x"],
            ["zapatos x", " zapato x"],
        ),
        ("a!!b!c!", ["a!b!c!"], ["a!bc"]),
        (r"[a-z]+\d(?i)$", [r"[A-Z]+\D(?I)$"], ["a1"]),
        ("a", ["A"], ["a\n", "a "]),
        ("%", [" "], [""]),
    ],
)
def test_pattern_edge_cases(spark, pattern, fitting, others):
    texts_df = create_df(
        spark, "text string", [(text,) for text in [*fitting, *others, None]]
    )
    actual = values(texts_df.select(LikePattern.parse(pattern, "!").matches("text")))
    assert actual == [True] * len(fitting) + [False] * len(others) + [None]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    texts_df = create_df(
        spark, "text string", [("a" * 200_000,), ("a" * 200_000 + "b",)]
    )
    start_time = time.monotonic()
    assert values(
        texts_df.select(LikePattern.parse("%a" * 12 + "%b").matches("text"))
    ) == [False, True]
    assert time.monotonic() - start_time < 20


def test_stock_alerts_filter_by_pattern(run):
    descriptions = [
        "Bota 100% cuero",
        "BOTÍN 100% lana",
        "bote 100 litros",
        "una bota 100%",
    ]
    products = [(code, text, 1, 1, 1, "i") for code, text in enumerate(descriptions)]
    alerts_df = run(
        "stock_alerts", {"pattern": "bot_ 100#%%", "escape": "#"}, producto=products
    )
    assert values(alerts_df, "codproducto") == [0]


def test_search_returns_one_row_per_matching_pattern_in_single_scan(run):
    products = [(1, "aXa a"), (2, "b_"), (3, ""), (4, None)]
    parameters = {"patterns": ["%A%", "_!_", "%", "%A%"]}
    matches_df = run("product_pattern_search", parameters, producto=products)
    assert values(matches_df, "codproducto", "pattern_no") == [
        (1, 1),
        (1, 3),
        (1, 4),
        (2, 2),
        (2, 3),
    ]
    assert (
        get_physical_plan(matches_df).count("FileScan"),
        get_physical_plan(matches_df).count("Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "bad", [{"patterns": []}, {"patterns": "%a%"}, {"escape": "!!"}]
)
def test_error_message_names_invalid_parameter(run, bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        run("product_pattern_search", bad)
