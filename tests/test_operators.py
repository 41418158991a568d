"""Test shared operators against brute-force reference results and on skewed data."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from pesoledger.operators import codes, skew
from pesoledger.operators.bands import BandLookup
from pesoledger.operators.numbering import add_row_numbers, add_row_numbers_by_group
from pesoledger.operators.overlap import peak_overlap
from pesoledger.operators.sorting import ascending, descending, sort_with_salt
from pesoledger.operators.tally import compute_partial_counts
from pesoledger.operators.update import update_matched
from tests.support import (
    to_multiset,
    create_df,
    index_by_key,
    get_physical_plan,
    values,
)


@pytest.fixture
def lopsided(spark, configure):
    """Return 240,000 rows, half sharing one key, with AQE and automatic broadcasts disabled."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(0, 240_000, numPartitions=16).select(key.alias("key"))


def get_largest_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    sizes = values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_finds_hot_keys_including_null(lopsided):
    assert skew.find_hot_keys(lopsided, "key") == [0]
    assert skew.find_hot_keys(
        lopsided.select(nullif("key", lit(0)).alias("key")), "key"
    ) == [None]
    assert skew.find_hot_keys(lopsided.filter("key > 0"), "key") == []


def test_join_distributes_hot_key_across_partitions(spark, lopsided):
    parent_df = spark.range(5_000).toDF("key")
    joined_df = skew.join_parent(lopsided, parent_df, "key")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        get_largest_partition_share(joined_df)
        < 0.2
        < 0.5
        <= get_largest_partition_share(lopsided.join(parent_df, "key"))
    )


def test_join_distributes_hot_key_from_single_input_partition(spark, lopsided):
    df = spark.range(120_000, numPartitions=1).withColumn(
        "key", (col("id") < 10).cast("long")
    )
    joined_df = skew.join_parent(
        df, spark.range(5_000).toDF("key"), "key", spread_by=["id"]
    )
    assert get_largest_partition_share(joined_df) < 0.2


def test_parent_is_broadcast_only_below_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    df = spark.range(50_000)
    assert "Broadcast" in get_physical_plan(
        skew.join_parent(df, spark.range(1_000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        skew.join_parent(df, spark.range(2_000), "id")
    )


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 40 + [None] * 30 + [404] * 20 + [2, 3, 405]
    df = create_df(spark, "key long, n int", [(key, n) for n, key in enumerate(keys)])
    parent_df = create_df(
        spark, "key long, label string", [(1, "a"), (2, None), (7, "c"), (None, "d")]
    )
    assert to_multiset(skew.join_parent(df, parent_df, "key", how)) == to_multiset(
        df.join(parent_df, "key", how)
    )


def test_join_parent_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.join_parent(spark.range(1), spark.range(1), "id", "full")


def test_salted_sort_distributes_duplicate_rows_across_partitions(lopsided):
    assert get_largest_partition_share(sort_with_salt(lopsided, "key")) < 0.15


def test_row_numbering_distributes_skewed_group_across_partitions(lopsided):
    numbered_df = add_row_numbers_by_group(
        lopsided.withColumn("tie", lit(1)), "key", [ascending("tie")], "n"
    )
    assert get_largest_partition_share(numbered_df) < 0.15
    group_stats_df = numbered_df.groupBy("key").agg(
        F.min("n").alias("first"),
        (F.max("n") - count("*")).alias("gaps"),
        (count("*") - count_distinct("n")).alias("repeats"),
    )
    assert values(group_stats_df.drop("key").distinct()) == [(1, 0, 0)]


@given(
    numbers=st.lists(st.none() | st.integers(0, 6), max_size=60),
    num_partitions=st.integers(1, 7),
    start=st.integers(-3, 2**40),
)
def test_row_numbers_do_not_depend_on_partitioning(
    spark, configure, numbers, num_partitions, start
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_df(spark, "x int", [(number,) for number in numbers]).repartition(
        num_partitions
    )
    sorted_numbers = sorted(
        numbers, key=lambda number: (number is not None, -(number or 0))
    )
    numbered_df = add_row_numbers(df, [descending("x")], "n", start)
    assert values(numbered_df, "n", "x") == list(enumerate(sorted_numbers, start))


key_start_length = st.tuples(
    st.just(0) | st.integers(0, 30), st.integers(0, 9), st.none() | st.integers(1, 9)
)


@pytest.mark.usefixtures("large_table_paths")
@given(spans=st.lists(key_start_length, min_size=40, max_size=70))
def test_peak_overlap_matches_brute_force(spark, spans):
    def to_timestamp(step):
        return datetime(2024, 1, 1) + timedelta(hours=10 * step)

    intervals = [
        (key, to_timestamp(start), length and to_timestamp(start + length))
        for key, start, length in spans
    ]
    expected = {}
    for key, timestamp, _ in sorted(intervals, key=lambda interval: interval[1]):
        overlap_count = sum(
            k == key and start <= timestamp < (end or datetime.max)
            for k, start, end in intervals
        )
        if overlap_count > expected.get(key, (0,))[0]:
            expected[key] = (overlap_count, timestamp)

    df = create_df(spark, "key long, a timestamp_ntz, b timestamp_ntz", intervals)
    assert (
        index_by_key(peak_overlap(df, "key", "a", "b"), "key", "peak", "peak_at")
        == expected
    )


bounds = st.none() | st.integers(-9, 40) | st.sampled_from([-(2**31), 2**31 - 1])
MEASURES = [None, *range(-10, 42), -(2**31), 2**31 - 1, 2**31, 2**62]


def make_tariff(spark, bands, is_small=True):
    numbered_bands = [(band_id, *band) for band_id, band in enumerate(bands)]
    schema = "band int, low long, high long, value decimal(18,2)"
    return BandLookup("test", create_df(spark, schema, numbered_bands), is_small)


@given(
    bands=st.lists(
        st.tuples(bounds, bounds, st.none() | st.integers(-5, 5)), max_size=6
    ),
    is_small=st.booleans(),
)
def test_band_join_and_lookup_match_brute_force(spark, bands, is_small):
    matches = {
        measure: [
            (band_id, value)
            for band_id, (low, high, value) in enumerate(bands)
            if None not in (low, high, measure) and low <= measure <= high
        ]
        for measure in MEASURES
    }
    tariff = make_tariff(spark, bands, is_small)
    joined_df = tariff.join(
        create_df(spark, "m long", [(m,) for m in MEASURES]), "m", "v"
    )
    assert sorted(values(joined_df)) == sorted(
        (m, *hit) for m in MEASURES for hit in matches[m]
    )

    unambiguous_values = {
        m: hits[0][1] if hits else None for m, hits in matches.items() if len(hits) < 2
    }
    result_df = tariff.lookup(
        create_df(spark, "m long", [(m,) for m in unambiguous_values]), "m", "v"
    )
    assert index_by_key(result_df, "m", "v") == unambiguous_values


@pytest.mark.parametrize(
    "use", [lambda df: df.count(), lambda df: df.filter("v > 9").first()]
)
def test_lookup_in_overlapping_bands_fails_regardless_of_action(spark, use):
    tariff = make_tariff(spark, [(1, 5, 1), (5, 9, None)])
    with pytest.raises(PySparkException, match="m 5 matches several test bands"):
        use(tariff.lookup(spark.range(4, 7).toDF("m"), "m", "v"))


def test_code_lists_over_size_limit_are_joined_without_broadcast(
    spark, extracts, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = extracts(
        catalogo=[("afp", 1, "Uno", 3), ("afp", 2), ("isapre", 3, "Tres")]
    )

    def build_labelled_df():
        df = spark.range(1, 4).toDF("code")
        return codes.CodeLists.read(spark, data_dir).attach(
            df, "afp", "code", label="fund"
        )

    assert "Broadcast" in get_physical_plan(build_labelled_df())
    monkeypatch.setattr(codes, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(build_labelled_df())
    assert index_by_key(build_labelled_df(), "code", "fund") == {1: "Uno", 2: None}


@given(
    numbers=st.lists(
        st.none() | st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1)
    )
)
def test_partial_counts_sum_to_row_and_distinct_counts(spark, numbers):
    counts = values(
        compute_partial_counts(
            create_df(spark, "x long", [(n,) for n in numbers]), ["x"]
        ),
        "rows",
        "values",
    )
    assert sum(row_count for row_count, _ in counts) == len(numbers)
    assert sum(distinct_count for _, distinct_count in counts) == len(set(numbers))


def test_update_changes_only_matched_rows_and_allows_nulls(spark):
    staff = [("a", 1, 10), ("b", 2, 20), ("c", 3, 30)]
    target_df = create_df(spark, "name string, id int, pay int", staff)
    source_df = create_df(spark, "id int, extra int", [(1, 5), (2, None), (9, 1)])
    updated_df = update_matched(
        target_df, source_df, "id", pay=col("pay") + col("extra")
    )
    assert sorted(values(updated_df)) == [("a", 1, 15), ("b", 2, None), ("c", 3, 30)]
    with pytest.raises(ValueError, match="no column wage"):
        update_matched(target_df, source_df, "id", wage=lit(1))


@pytest.mark.parametrize("ansi", [True, False])
def test_update_fails_on_decimal_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    target_df = create_df(spark, "id long, pay decimal(4,2)", [(0, 99)])
    with pytest.raises(PySparkException, match="does not fit pay"):
        update_matched(target_df, spark.range(1), "id", pay=col("pay") * 2).collect()
