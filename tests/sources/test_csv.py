"""Tests for reading and writing CSV files. All files are synthetic, including the malformed ones."""

import gzip

import pytest

from tallyloom.errors import InputError
from tallyloom.feeds import EXPORT_SALES
from tallyloom.session import temporary_settings
from tallyloom.sources.csv import (
    read_feed_csv,
    read_inferred_csv,
    read_raw_csv,
    write_csv,
)
from tests.samples import SALES_CSV, write_file
from tests.support import assert_rows_equal, executed_plans, make_df, collect_tuples


def test_reads_ragged_rows_and_unnamed_columns(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}a,,c\r\n1\r\n\r\n"","x ""y""", 3 ,4\r\n'
    df = read_raw_csv(spark, write_file(tmp_path, "in.csv", text))
    assert df.columns == ["a", "_c1", "c"]
    assert_rows_equal(df, [("1", None, None), (None, 'x "y"', " 3 ")])


@pytest.mark.parametrize(
    "breaks", [[], ["two\nlines", "cr\r\nlf"]], ids=["flat", "line breaks"]
)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, breaks):
    values = [
        "#x",
        " pad ",
        "1,200",
        '32"',
        '""',
        "back\\",
        "É😀",
        "NA",
        "a",
        None,
        *breaks,
    ]
    rows = [(value, value) for value in values]
    write_csv(make_df(spark, "a string, `b c` string", rows), str(tmp_path / "out"))
    assert_rows_equal(
        read_raw_csv(spark, str(tmp_path / "out"), multiline=bool(breaks)), rows
    )


@pytest.mark.parametrize("field", ["x", '32"', '"M'])
def test_large_file_is_split_into_partitions_regardless_of_quotes(
    spark, tmp_path, field
):
    path = write_file(tmp_path, "in.csv", f"a,b\n1,{field}\n" + '1,"x,y"\n' * 4_999)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        df = read_raw_csv(spark, path)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert df.count() == 5_000


def test_feed_columns_match_regardless_of_case_and_order(spark, tmp_path):
    path = write_file(tmp_path, "in.csv", "Gross-Amt,Remark, date \n5,hi,06-05-21\n")
    df = read_feed_csv(spark, path, EXPORT_SALES, ["sale_date", "gross_amt"])
    assert df.columns == ["gross_amt", "Remark", "sale_date"]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "no header"),
        ("DATE,Note,note\n", "Clashing"),
        ("Months\n", "Missing columns: DATE"),
    ],
)
def test_rejects_invalid_headers(spark, tmp_path, text, complaint):
    with pytest.raises(InputError, match=complaint):
        read_feed_csv(
            spark, write_file(tmp_path, "in.csv", text), EXPORT_SALES, ["sale_date"]
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path, "in/1.csv", "a,b\n1,2\n")
    write_file(tmp_path, "in/2.csv", "b,a\n2,1\n")
    for multiline in (False, True):
        with pytest.raises(InputError, match="same header line"):
            read_raw_csv(spark, str(tmp_path / "in"), multiline)


def test_reads_files_whose_headers_match_after_normalization(spark, tmp_path):
    write_file(tmp_path, "in/1.csv", "Gross Amt,b\n1,2\n")
    write_file(tmp_path, "in/2 50%.csv", "\n  \nGROSS-AMT, B\n3,4\n")
    write_file(tmp_path, "in/3.csv", "")
    (tmp_path / "in/4.csv.gz").write_bytes(gzip.compress(b"gross_amt,b\n5,6\n"))
    df = read_raw_csv(spark, str(tmp_path / "in"))
    assert df.columns == ["Gross Amt", "b"]
    assert_rows_equal(df, [("1", "2"), ("3", "4"), ("5", "6")])


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    path = write_file(
        tmp_path, "in.csv", '\N{BYTE ORDER MARK}"a,",b\n32","x\n\ny"\n1,2\n'
    )
    assert_rows_equal(
        read_raw_csv(spark, path, multiline=True), [('32"', "x\n\ny"), ("1", "2")]
    )


def test_read_raw_csv_triggers_no_spark_job(spark, tmp_path):
    path = write_file(tmp_path, "in.csv", SALES_CSV)
    with executed_plans(spark) as plans:
        read_raw_csv(spark, path)
    assert plans == []


def test_infers_column_types(spark, tmp_path):
    path = write_file(tmp_path, "in.csv", "n,x,flag\n1,2,True\n2,2.5,False\n")
    df = read_inferred_csv(spark, path, rows=1)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("flag", "boolean")]
    assert len(collect_tuples(df)) == 1
