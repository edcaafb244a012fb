"""Tests for label and name normalization and CSV parsing. All test data is synthetic."""

from tallyloom.functions import csv_text, rowwise, text
from tallyloom.operators.columns import normalize_name
from tests.support import assert_converts, make_df, collect_tuples


def test_fill_blank_fills_null_and_empty_but_preserves_whitespace(spark):
    assert_converts(
        spark, text.fill_blank, {None: "Unknown", "": "Unknown", " ": " ", "NA": "NA"}
    )


def test_missing_tokens_require_exact_case_sensitive_match(spark):
    unchanged = {value: value for value in ("na", "NA ", "NAN", "none")}
    assert_converts(
        spark, text.null_if_missing, dict.fromkeys(text.MISSING_TOKENS) | unchanged
    )


def test_label_key_uppercases_ascii_only(spark):
    assert_converts(spark, text.label_key, {" inr ": "INR", "  ": None, "écru": "éCRU"})


def test_normalizes_skus_and_names(spark):
    assert_converts(spark, text.plain_sku, {" tn104_écr–xl ": "TN104CRXL", "--": ""})
    assert_converts(spark, text.plain_name, {"Straße café, Ltd.": "STRASSECAFÉLTD"})


def test_is_pattern_validates_regex_syntax(spark):
    expected = {"^a+": True, "": True, None: True, "*a": False, "[": False, "\\": False}
    assert_converts(spark, text.is_pattern, expected)


def test_split_lines_skips_bom_and_blank_lines(spark):
    expected = {
        "\N{BYTE ORDER MARK}a\r\n\r\n  \n\tb \nc": ["a", "\tb ", "c"],
        "": [],
        " \n": [],
    }
    assert_converts(spark, csv_text.split_lines, expected)


def test_split_fields_unquotes_values_and_converts_empty_to_null(spark):
    expected = {
        "a, b ,,": ["a", " b ", None, None],
        '"1,200","",x': ["1,200", None, "x"],
        '"12""","""",",",""","""': ['12"', '"', ",", '","'],
        '"' + 'long ""text"",' * 5_000 + '"': ['long "text",' * 5_000],
    }
    assert_converts(spark, csv_text.split_fields, expected)
    assert_converts(
        spark,
        csv_text.count_fields,
        {line: len(fields) for line, fields in expected.items()},
    )


def test_header_normalization_matches_between_python_and_spark(spark):
    headers = [
        " Courier Status\t",
        "ship-state",
        "GROSS  AMT",
        "ÉCRU",
        "\N{NO-BREAK SPACE}x",
    ]
    assert_converts(
        spark,
        csv_text.header_key,
        {header: normalize_name(header) for header in headers},
    )


def test_row_statistics_skip_nulls_and_break_ties_by_column_order(spark):
    labels = {"a": "A", "b": "B", "c": "C"}
    df = make_df(
        spark, "a int, b int, c int", [(None, 7, 7), (3, 0, 3), (None, None, None)]
    )
    statistics = df.select(
        rowwise.row_range(labels),
        rowwise.row_argmax(labels),
        rowwise.row_argmin(labels),
        rowwise.row_sum(labels),
        rowwise.row_count(labels),
    )
    assert collect_tuples(statistics) == [
        (0, "B", "B", 14, 2),
        (3, "A", "B", 6, 3),
        (None, None, None, 0, 0),
    ]
