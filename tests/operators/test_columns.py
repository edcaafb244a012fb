"""Tests for column utilities, filters and simple aggregations."""

import pytest
from pyspark.sql import functions as F

from tallyloom.errors import InputError
from tallyloom.operators import aggregates, columns, filters
from tests.support import assert_rows_equal, make_df, collect_tuples


def test_headers_match_by_normalized_name(spark):
    df = make_df(spark, "` Courier Status ` string, `a.b``c` string", [("x", "y")])
    assert columns.normalize_headers(df).columns == ["courier_status", "a.b`c"]
    selected_df = columns.select_and_rename(
        df, {"odd": "A.B`C", "courier": "courier-status"}
    )
    assert (selected_df.columns, collect_tuples(selected_df)) == (
        ["odd", "courier"],
        [("y", "x")],
    )


def test_missing_and_ambiguous_columns_raise_input_error(spark):
    df = make_df(spark, "`ship-state` string, `Ship State` string", [])
    with pytest.raises(InputError, match="ship_state"):
        columns.normalize_headers(df)
    with pytest.raises(InputError, match="Qty, SKU"):
        columns.require_columns(df, ["Qty", "ship_state", "SKU"])


def test_convert_columns_preserves_other_columns(spark):
    df = make_df(spark, "`x.y` string, n int, id int", [("kept", 1, 7)])
    converted_df = columns.convert_columns(
        df, ["n", "absent"], lambda col: col + 1, first=["id"]
    )
    assert (converted_df.columns, collect_tuples(converted_df)) == (
        ["id", "x.y", "n"],
        [(7, "kept", 2)],
    )


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("écr", ["TN-ÉCR"]),
        ("o'n", ["O'NECK"]),
        (r"\.", ["k4.x"]),
        ("", ["TN-ÉCR", "O'NECK", "k4.x", None]),
        (None, ["TN-ÉCR", "O'NECK", "k4.x", None]),
    ],
)
def test_search(spark, pattern, found):
    df = make_df(spark, "sku string", [("TN-ÉCR",), ("O'NECK",), ("k4.x",), (None,)])
    assert_rows_equal(filters.search(df, "sku", pattern), [(sku,) for sku in found])


def test_search_rejects_invalid_regex_on_empty_input(spark):
    with pytest.raises(InputError, match="regular expression"):
        filters.search(make_df(spark, "sku string", []), "sku", "(red")


def test_null_profile_counts_only_nulls(spark):
    df = make_df(spark, "`a b` string, x double", [("", float("nan")), (None, 1.0)])
    assert collect_tuples(aggregates.null_profile(df)) == [(1, 0)]
    assert collect_tuples(aggregates.null_profile(df.limit(0))) == [(0, 0)]


def test_reaggregate_sorts_and_drops_null_keys(spark):
    df = make_df(
        spark, "k string, v double", [("b", 1.0), ("b", 2.0), (None, 5.0), ("a", None)]
    )
    assert collect_tuples(aggregates.reaggregate(df, "k", "v")) == [
        ("a", 0.0),
        ("b", 3.0),
    ]


@pytest.mark.parametrize(
    ("values", "shares"), [((3, -1), (1.5, -0.5)), ((2, -2), (None, None))]
)
def test_share_of_total(spark, values, shares):
    df = make_df(spark, "v int", [(value,) for value in values])
    assert_rows_equal(aggregates.share_of_total(df, "v"), zip(values, shares))


def test_deduplicate_by_key_keeps_all_columns_from_max_row(spark):
    df = make_df(
        spark,
        "a string, k int, b string, t int",
        [("z", 1, "z", 1), (None, 1, "z", 2), ("", 1, None, 2), ("x", None, "y", 0)],
    )
    deduplicated_df = aggregates.deduplicate_by_key(df, ["k"], ["t"], n=F.count("*"))
    assert_rows_equal(deduplicated_df, [("", 1, None, 2, 3), ("x", None, "y", 0, 1)])
