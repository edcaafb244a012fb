"""Tests for Order MinHash against a reference implementation."""

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.fingerprints import (
    CHARACTER_SEPARATOR,
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples


def compute_similarities(spark, pairs, sketch=OrderMinHash()):
    df = make_df(spark, "one string, other string", pairs)
    similarity = signature_similarity(
        sketch.signature(df.one), sketch.signature(df.other)
    )
    return [value for (value,) in collect_tuples(df.select(similarity))]


def collision_rate(left_text, right_text, k, tuple_size):
    """Estimate how often both texts select the same ordered k-mers under random permutations."""

    def enumerate_kmers(text):
        counts = Counter()
        for start in range(len(text) - k + 1):
            counts[kmer := text[start : start + k]] += 1
            yield kmer, counts[kmer]

    def select_kmers(items, ranks):
        smallest = sorted(items, key=ranks.get)[:tuple_size]
        return [item[0] for item in items if item in smallest]

    rng = random.Random(0)
    left = list(enumerate_kmers(left_text))
    right = list(enumerate_kmers(right_text))
    permutations = ({item: rng.random() for item in left + right} for _ in range(4_000))
    return mean(
        select_kmers(left, ranks) == select_kmers(right, ranks)
        for ranks in permutations
    )


@pytest.mark.parametrize(("k", "tuple_size"), [(1, 2), (3, 3)])
def test_similarity_approximates_reference_collision_rate(spark, k, tuple_size):
    pairs = [
        ("aaaaaaaaaaaabbbb", "aaaabbbbbbbbbbbb"),
        ("abcdefghijklmnop", "ijklmnopabcdefgh"),
        ("the cat sat on the mat", "the cat sat on a hat"),
    ]
    sketch = OrderMinHash(
        k, tuple_size, permutations=1_000, rotations=4, separator=CHARACTER_SEPARATOR
    )
    expected = [collision_rate(*pair, k, tuple_size) for pair in pairs]
    assert compute_similarities(spark, pairs, sketch) == pytest.approx(
        expected, abs=0.04
    )


def test_similarity_decreases_with_edits_and_reordering(spark):
    rng = random.Random(5)
    words = generate_text(rng, 2_000).split()
    other_words = generate_text(rng, 2_000).split()
    variants = [words, words[:-100] + other_words[:100], words[1_000:] + words[:1_000]]
    variants += [words[:1_000] + other_words[:1_000], other_words]
    similarities = compute_similarities(
        spark, [(" ".join(words), "\n".join(variant)) for variant in variants]
    )
    assert similarities[0] == 1 and similarities[-1] < 0.05
    assert all(
        previous > current for previous, current in zip(similarities, similarities[1:])
    )


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(
    spark, either_ansi_mode, capsys
):
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = collect_tuples(
        fingerprints_df.select("text", signature_to_hex(F.col("signature")))
    )
    assert len(rows) == len(make_edge_case_rows()) and {
        len(signature) for _, signature in rows
    } == {512}
    distinct_pairs = {
        (tuple((text or "").encode().split()), signature) for text, signature in rows
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({signature for _, signature in distinct_pairs})
    )
    fingerprints_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_long_document_is_not_truncated(spark):
    words = generate_text(random.Random(6), 500_000).split()
    (similarity,) = compute_similarities(
        spark, [(" ".join(words), " ".join(words[:350_000]))]
    )
    assert similarity == pytest.approx(0.7**2, abs=0.2)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
