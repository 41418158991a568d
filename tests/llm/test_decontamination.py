import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from pesoledger.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    Shingles,
    drop_leaks,
    find_leaks,
    find_skipped_items,
)
from pesoledger.llm.queries import benchmark_leaks
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df, get_physical_plan, values

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    normalized = regex.sub(r"[\p{P}\p{S}\p{Z}\x85]", " ", (text or "").lower())
    return split_words(
        regex.sub(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", normalized)
    )


def get_ngrams(tokens, ngram_size):
    return set(zip(*(tokens[offset:] for offset in range(ngram_size))))


def brute_force_matches(docs, items):
    items_by_ngram_size = defaultdict(list)
    matches = Counter()
    for item_id, text in set(items):
        if ngram_size := min(len(words(text)), 5):
            items_by_ngram_size[ngram_size].append(
                (item_id, get_ngrams(words(text), ngram_size))
            )
    for doc_id, text in docs:
        for ngram_size, item_group in items_by_ngram_size.items():
            doc_ngrams = get_ngrams(words(text), ngram_size)
            for item_id, item_ngrams in item_group:
                if 5 * (overlap := len(item_ngrams & doc_ngrams)) >= 4 * len(
                    item_ngrams
                ):
                    matches[
                        doc_id,
                        item_id,
                        len(item_ngrams),
                        overlap,
                        overlap / len(item_ngrams),
                    ] += 1
    return matches


def test_matches_short_items_unspaced_scripts_and_unicode_punctuation(spark):
    # Synthetic benchmark questions, each mapped to the form it takes in a document.
    quotes_by_item = {
        "Polonium": "«POLONIUM»",
        "radium salts?": "radium\xa0salts",
        "name three isotopes": "name—three…isotopes",
        "Who discovered radioactive thorium?": "Who discovered radioactive thorium?",
        "What's the miner's name in the town's oldest song": "What’s the miner’s name in the "
        "town’s oldest song",
        "谁发现了放射性元素钋并且两次获得大奖？": "请问谁发现了放射性元素钋并且两次获得大奖呢",
        "元素の名": "この元素の名は",
        "ใครค้นพบธาตุนี้": "ถามว่าใครค้นพบธาตุนี้กันแน่",
    }
    items = [*enumerate(quotes_by_item), (20, "?!"), (21, None)]
    docs = [
        (n, f"{generate_text(n, 900)} {text} {generate_text(-n, 9)}")
        for n, text in enumerate(quotes_by_item.values())
    ]
    docs += [
        (50, "poloniums, salts radium; who discovered radioactive 元素"),
        (51, "Polonium"),
    ]
    docs_df = documents(spark, docs)
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    actual = to_multiset(find_leaks(docs_df, benchmark_df))
    assert actual == brute_force_matches(docs, items)
    assert sorted(row[:2] for row in actual) == [*((n, n) for n in range(8)), (51, 0)]

    config = LeakSearchConfig(min_item_words=3)
    assert sorted(values(drop_leaks(docs_df, benchmark_df, config), "doc_id")) == [
        0,
        1,
        50,
        51,
    ]
    assert dict(values(find_skipped_items(benchmark_df, config))) == {
        0: 1,
        1: 2,
        20: 0,
        21: 0,
    }


def test_sample_leaks_match_brute_force_without_shuffle(spark, sample):
    docs, items = (
        values(spark.read.parquet(f"{sample}/{table}.parquet"), key, "text")
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    leaks_df = benchmark_leaks(spark, sample)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert to_multiset(leaks_df) == brute_force_matches(docs, items) != {}


@pytest.mark.parametrize("size", [1, 2, 5, 10, 15, 35, 130, 1000])
def test_scattered_ngrams_match_at_threshold_but_not_below(size):
    item_words = generate_text(size, size + 4, "qrstuvwxyz").split()
    min_overlap = -(-4 * size // 5)
    index = ItemIndex(
        pa.table({"item_id": [1], "text": [" ".join(item_words)]}), LeakSearchConfig()
    )

    def make_document(seed, overlap):
        offsets = random.Random(seed).sample(range(size), overlap)
        return " ".join(
            f"{generate_text((seed, offset), 30)} {' '.join(item_words[offset : offset + 5])}"
            for offset in offsets
        )

    texts = [
        make_document(seed, overlap)
        for overlap in (min_overlap, min_overlap - 1)
        for seed in range(8)
    ]
    assert [len(matches) for matches in index.matches(pa.array(texts))] == [1] * 8 + [
        0
    ] * 8


def make_templated_items(template_words, suffix_words):
    """Return a template prefix, 100 benchmark items that start with it, and their index."""
    template = generate_text("template", template_words)
    items = [
        (n, f"{template} {generate_text(n, suffix_words, 'qrstuvwxyz')}")
        for n in range(100)
    ]
    table = pa.table(list(zip(*items)), ["item_id", "text"])
    return template, items, ItemIndex(table, LeakSearchConfig())


def test_shared_template_alone_produces_no_candidates():
    template, items, index = make_templated_items(14, 20)
    texts = pa.array(
        [
            f"{generate_text('host', 50)} {template}",
            f"{generate_text('host', 50)} {items[7][1]}",
        ]
    )
    assert list(index.candidates(Shingles(texts, 5))) == [(1, 7)]


@pytest.mark.parametrize(
    ("template_words", "own_words"), [(14, 20), (24, 10), (27, 7), (40, 2)]
)
def test_truncated_templated_leaks_match_brute_force(template_words, own_words):
    _, items, index = make_templated_items(template_words, own_words)
    docs = [
        (
            n,
            " ".join(
                [generate_text(("host", n), 200), *text.split()[: -(n % 10) or None]]
            ),
        )
        for n, text in items
    ]
    matches_per_doc = index.matches(pa.array([text for _, text in docs])).to_pylist()
    pairs = [
        (n, match["item_id"])
        for n, matches in enumerate(matches_per_doc)
        for match in matches
    ]
    assert (
        sorted(pairs)
        == sorted(row[:2] for row in brute_force_matches(docs, items))
        != []
    )


@pytest.mark.parametrize("block_bytes", [2**20, 1500])
def test_handles_edge_case_rows_and_items_across_block_sizes(spark, block_bytes):
    passage = generate_text("item", 24)
    items = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, "?!"),
        (4, "two words"),
    ]
    items += [
        (5, "and"),
        (6, "same " * 30),
        (7, " ".join(generate_text("long", 300_000).split()[-300:])),
    ]
    docs = [
        *make_edge_case_rows(),
        (50, f"«\n{passage.upper().replace(' ', ', ')}."),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs))
    config = LeakSearchConfig(block_bytes=block_bytes)
    benchmark_df = with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))

    expected = brute_force_matches(docs, items)
    assert {item_id for _, item_id, *_ in expected} == {1, None, 4, 5, 6, 7}
    assert to_multiset(find_leaks(docs_df, benchmark_df, config)) == expected
    clean_df = drop_leaks(docs_df, benchmark_df, config)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == Counter(
        doc for doc in docs if not brute_force_matches([doc], items)
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "a b c d e")])
    assert (
        find_leaks(docs_df.limit(0), benchmark_df).count()
        == find_leaks(docs_df, benchmark_df.limit(0)).count()
        == 0
    )
    assert drop_leaks(docs_df, benchmark_df.limit(0)).count() == 1
