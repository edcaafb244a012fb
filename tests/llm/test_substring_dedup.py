"""Compare the suffix merge sort with sorted(), and repeat detection with a brute-force scan."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.anchored_suffixes import AnchoredSuffixes
from tallyloom.llm.substring_dedup import (
    SortSizes,
    SuffixMergeSort,
    find_repeats,
    non_repeated_bytes,
    remove_repeats,
)
from tallyloom.llm.suffix_runs import (
    Run,
    decode_runs,
    encode_run,
    lcp_array,
    merge_runs,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

# Small enough to force three shuffle levels and skewed anchors.
TINY_SORT_SIZES = SortSizes(sorted_at_once=500, merged_at_once=200, fan_out=3)


def brute_force_dedup(rows, length):
    """Yield the document ID, removed byte ranges and remaining bytes for each row."""
    ranked_texts = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - length + 1):
            first_rank_by_window.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank_by_window[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), remaining


def assert_matches_brute_force(docs_df, length=50, sizes=SortSizes()):
    repeats_df = find_repeats(docs_df, length, sizes).select(
        "doc_id", "repeats", non_repeated_bytes()
    )
    actual = [
        (i, tuple(map(tuple, spans)), bytes(remaining))
        for i, spans, remaining in repeats_df.collect()
    ]
    assert Counter(actual) == Counter(
        brute_force_dedup(collect_tuples(docs_df.select("doc_id", "text")), length)
    )


@pytest.mark.parametrize("runs", [1, 2, 5, 64, 70])
def test_merging_front_coded_runs_returns_sorted_strings_and_lcp(runs):
    rng = np.random.default_rng(runs)
    alphabet = np.array([0, 1, 255], np.uint8)
    sorted_runs = [
        sorted(map(bytes, rng.choice(alphabet, (n, 7))))
        for n in rng.integers(1, 300, runs)
    ]
    matrices = [
        np.frombuffer(b"".join(run), np.uint8).reshape(-1, 7) for run in sorted_runs
    ]
    encoded = [
        encode_run(Run(strings, lcp_array(strings)), text_width=5)
        for strings in matrices
    ]
    merged = merge_runs(*decode_runs(encoded, text_width=5, width=7))
    expected = sorted(string for run in sorted_runs for string in run)
    assert list(map(bytes, merged.strings)) == expected
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert merged.lcp.tolist() == [0, *prefix_lengths]


def test_injected_repeats_of_varying_length_match_brute_force(spark, either_scale):
    rng = random.Random(6)
    source = generate_text(rng, 300)
    boilerplate = "Every right there is has been reserved.\n"

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 44, 46, 48, 50, 52, 70, 200])]

    generators = [
        sample_substring,
        sample_substring,
        lambda: boilerplate,
        lambda: generate_text(rng, 5),
        lambda: "ab" * rng.randrange(40),
    ]
    texts = ["".join(rng.choice(generators)() for _ in range(5)) for _ in range(300)]
    assert_matches_brute_force(
        documents(spark, enumerate(texts + texts[:20] + [source] * 30)),
        sizes=TINY_SORT_SIZES,
    )


@pytest.mark.parametrize("length", [2, 13])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\0", k=rng.randrange(5 * length))) for _ in range(200)
    ]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)), length, TINY_SORT_SIZES
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    assert_matches_brute_force(spark.read.parquet(f"{data_dir}/documents.parquet"))


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )


def test_boilerplate_and_duplicate_documents_do_not_skew_tasks(spark):
    rng = random.Random(7)
    boilerplate = "Every right there is has been reserved."
    duplicate_text = rng.randbytes(150).hex()
    texts = [
        rng.randbytes(50).hex() + boilerplate + rng.randbytes(50).hex()
        for _ in range(3_000)
    ]
    docs_df = documents(spark, enumerate(texts + [duplicate_text] * 3_000))
    sorter = SuffixMergeSort(
        AnchoredSuffixes(50), SortSizes(20_000, 1_000), buckets=200
    )
    suffixes_per_task = Counter()
    for task, run in collect_tuples(
        sorter.first_runs(docs_df.selectExpr("doc_id doc", "0 variant", "text"), 1)
    ):
        suffixes_per_task[task] += decode_runs(
            [run], sorter.suffixes.text_width, sorter.suffixes.width
        )[1][-1]
    assert (
        max(suffixes_per_task.values()) < 1_500 and suffixes_per_task.total() < 200_000
    )


def test_remove_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    passage = "0123456789" * 6
    rows = [
        (1, f"é{passage}é"),
        (2, f"ab©{passage}ècd"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeats(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df.filter(F.col("repeats") == "repeats").select(
            "doc_id", "text", "n_chars"
        ),
        [(*rows[0], 62), (2, "abcd", 4), (4, None, None), (5, "", 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
