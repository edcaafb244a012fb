"""Tests for raking (iterative proportional fitting) and mixture sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm.mixing import (
    MixtureConfig,
    describe_text,
    sample_mixture,
    fit_mixture,
    mix_documents,
    fit_raking_factors,
)
from tests.llm.corpora import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])


def drawn(tokens, factors):
    return tokens * np.minimum(factors[0][ROWS] * factors[1][COLUMNS], 1)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([600.0, 100, 150, 150])
    a, b, c, d = drawn(
        tokens,
        fit_raking_factors(
            tokens, [ROWS, COLUMNS], np.array([[50, 50], [40, 60]]), 0.1
        ),
    )
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (50, 40, 100, 6)
    )


def test_raking_compensates_for_saturated_cell():
    tokens = np.array([600.0, 200, 190, 10])
    factors = fit_raking_factors(tokens, [ROWS, COLUMNS], np.full((2, 2), 180), 0.36)
    assert drawn(tokens, factors) == pytest.approx([10, 170, 170, 10], abs=1e-3)


def test_values_without_targets_share_remaining_budget_and_shortfall_warns(spark):
    sites = [("a", 900), ("b", 400), (None, 100), ("rare", 100), ("blank", None)]
    df = make_df(spark, "site string, n_tokens long", sites)
    config = MixtureConfig({"site": {"rare": 0.4, "absent": 0.2}}, budget_share=0.2)
    with pytest.warns(UserWarning, match="by 16.7%"):
        probabilities = dict(collect_tuples(fit_mixture(df, ["site"], config).rows))
    expected = {
        "a": 75 / 900,
        "b": 50 / 400,
        "unknown": 25 / 100,
        "rare": 1,
        "blank": 0.2,
    }
    assert probabilities == pytest.approx(expected)


def test_meets_per_source_targets_at_high_cardinality(spark, either_scale):
    rng = random.Random(1)
    rows = [
        (f"s{n}", lang, rng.randint(300, 3_000))
        for n in range(2_000)
        for lang in ("en", "de")
    ]
    cells = make_df(spark, "source string, lang string, n_tokens long", rows)
    config = MixtureConfig({"lang": {"en": 0.6}}, budget_share=0.2)
    fitted = fit_mixture(cells, ["source", "lang"], config).rows.join(
        cells, ["source", "lang"]
    )
    fitted_pdf = fitted.selectExpr("*", "probability * n_tokens AS drawn").toPandas()
    by_source = fitted_pdf.groupby("source")
    budget = 0.2 * fitted_pdf.n_tokens.sum()
    sqrt_tokens = by_source.n_tokens.sum() ** 0.5
    assert np.allclose(
        by_source.drawn.sum(), budget * sqrt_tokens / sqrt_tokens.sum(), rtol=1e-3
    )
    assert fitted_pdf.drawn[fitted_pdf.lang == "en"].sum() == pytest.approx(
        0.6 * budget
    )


def test_sample_matches_source_lang_and_topic_marginals(spark):
    rng = random.Random(7)
    sources = rng.choices(["hot", "books", "code"], [6, 2, 2], k=20_000)
    rows = [
        (
            i,
            generate_text(rng, 10),
            *rng.choices(["en", "de"], [4 if source == "hot" else 1, 1]),
            source,
            0,
        )
        for i, source in enumerate(sources)
    ]
    targets = {
        "source": {"hot": 0.2, "books": 0.5, "code": 0.3},
        "lang": {"en": 0.45, "de": 0.55},
        "topic": {"0": 0.6, "1": 0.4},
    }
    docs = make_df(spark, SCHEMA, rows)
    config = MixtureConfig(targets, budget_share=0.25, topics=2)
    mixed = mix_documents(docs, config).select("doc_id", "mix.*").toPandas()
    assert mixed.n_tokens.sum() == pytest.approx(50_000, rel=0.03)
    for dimension, shares in targets.items():
        tokens = mixed.groupby(mixed[dimension].astype(str)).n_tokens.sum()
        assert dict(tokens / tokens.sum()) == pytest.approx(shares, abs=0.02)
    repartitioned_sample = sample_mixture(docs.repartition(3), config).toPandas()
    assert sorted(repartitioned_sample.doc_id) == sorted(mixed.doc_id)


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = ["Gardening: the gardening of a border", "my GARDENING", None, "a b, c!"]
    df = make_df(spark, "text string", [(text,) for text in texts])
    features = collect_tuples(
        df.select(describe_text(df.text, 1_000).alias("about")).select("about.*")
    )
    assert (
        features == [(6, features[0][1]), (2, features[0][1]), (0, 0), (3, 0)]
        and features[0][1]
    )


def test_sampling_preserves_edge_case_rows_and_selects_duplicates_together(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows() * 2))
    with pytest.warns(UserWarning, match="misses a target"):
        result = sample_mixture(docs, MixtureConfig(budget_share=0.9))
    before = Counter(collect_tuples(docs))
    after = Counter(collect_tuples(result))
    assert result.dtypes == docs.dtypes
    assert after and all(before[row] == count for row, count in after.items())


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [])).count() == 0
