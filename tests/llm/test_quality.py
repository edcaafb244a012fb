"""Tests for the co-training quality classifier, evaluated on held-out labels."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.logistic import Logistic, sigmoid
from tallyloom.llm.quality import (
    CoTrainingConfig,
    _collect_sample,
    classify_documents,
    drop_defective,
)
from tallyloom.llm.queries import defect_label_conditions
from tests.llm.corpora import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_sample_dir, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def junk():
    return {"junk": F.col("quality") == 0}


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), ridge=0.1
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_collect_sample_returns_all_examples_with_bounded_memory():
    rng = np.random.default_rng(1)
    term_ids = rng.integers(1, 5_000, (8_000, 1_000), np.int32) * np.int32(
        [1, -1]
    ).repeat(500)
    example_ids = rng.permutation(len(term_ids))
    fields = [
        pa.array(list(part)) for part in (*np.hsplit(term_ids, 2), example_ids[:, None])
    ]
    views = pa.StructArray.from_arrays(fields, ["terms", "stems", "page"])
    input_table = pa.table(
        {"example": example_ids, "defective": example_ids % 2 == 0, "views": views}
    )
    tracemalloc.start()
    try:
        sample, terms, content = _collect_sample(iter(input_table.to_batches(500)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * term_ids.nbytes
    assert sample["pages"].to_pylist() == [
        [example_id] for example_id in range(len(term_ids))
    ]
    assert np.array_equal(
        terms[content.columns], term_ids[np.argsort(example_ids)].ravel()
    )


def test_predicts_held_out_labels_on_sample_data(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    result = classify_documents(
        docs, labels.where(~is_held_out), defect_label_conditions()
    )
    predictions = result.join(labels.where(is_held_out), "doc_id").toPandas()
    assert ((predictions.p_junk > 0.5) == (predictions.quality == 0)).mean() >= 0.97
    assert ((predictions.p_toxic > 0.5) == (predictions.toxic == 1)).mean() >= 0.95
    assert (
        predictions.keep[(predictions.quality == 1) & (predictions.toxic == 0)].mean()
        >= 0.98
    )


def test_detects_toxic_texts_in_every_language(spark):
    sample_dir = get_sample_dir("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 4 == 0
    result = classify_documents(
        docs, labels.where(is_train), {"toxic": F.col("toxic") == 1}
    )
    predictions = result.join(labels.where(~is_train), "doc_id").join(
        docs.drop("text"), "doc_id"
    )
    drop_rates = 1 - predictions.toPandas().groupby(["toxic", "lang"]).keep.mean()
    assert len(drop_rates[1]) == 4
    assert drop_rates[1].min() >= 0.8 and drop_rates[0].max() <= 0.02, drop_rates.round(
        3
    ).to_dict()


def test_content_view_learns_hundreds_of_rare_words(spark):
    # Synthetic spam: each of 300 generated words appears in only five labelled texts.
    rng = random.Random(15)
    spam_words = ["".join(rng.choices("bcdfghjpqxy", k=7)) for _ in range(300)]
    spam = [
        (i, f"{generate_text(rng, 30)} {spam_words[i % 300]}") for i in range(1_800)
    ]
    clean = [(i, generate_text(rng, 31)) for i in range(1_800, 9_000)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(i, int(i >= 1_800)) for i in range(300, 8_700)]
    )
    result = classify_documents(
        documents(spark, spam + clean), labels, junk(), CoTrainingConfig(0)
    )
    flagged_ids = result.where("p_junk_content > 0.5").toPandas().doc_id
    assert (flagged_ids < 300).sum() == 300 and (flagged_ids >= 8_700).sum() <= 3


def test_content_view_learns_new_words_from_page_view_pseudo_labels(spark):
    # Synthetic spam: "jackpot" texts are labelled; "lottery" texts from the same source are not.
    rng = random.Random(13)
    templates = [("news", "")] * 4 + [("spam", "jackpot "), ("spam", "lottery ")]
    rows = [
        (
            doc_id,
            templates[doc_id % 6][1] + generate_text(rng, 60),
            "en",
            templates[doc_id % 6][0],
            0,
        )
        for doc_id in range(1_800)
    ]
    docs = make_df(
        spark,
        SCHEMA,
        [*rows, (-1, "lottery " + generate_text(rng, 60), "en", "news", 0)],
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(i, int(i % 6 < 4)) for i in range(900) if i % 6 < 5]
    )

    def predict_junk_probability(rounds):
        result = classify_documents(
            docs, labels, junk(), CoTrainingConfig(rounds=rounds)
        )
        return result.where("doc_id = -1").first().p_junk_content

    assert (
        predict_junk_probability(rounds=0) < 0.1
        and predict_junk_probability(rounds=2) > 0.5
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(14)
    clean = [(doc_id, generate_text(rng, 50)) for doc_id in range(100, 160)]
    # Synthetic text, deliberately corrupted.
    corrupted = [
        (doc_id, generate_text(rng, 50).replace(" ", "$$$ "))
        for doc_id in range(200, 230)
    ]
    edge_case_labels = [(None, 0), (101, None), (200, 1), (102, 1), (999, 0)]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean + corrupted[:20]
    ] + edge_case_labels
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + clean + corrupted)
    )
    result = drop_defective(
        docs, make_df(spark, LABELS_SCHEMA, labels), junk(), CoTrainingConfig(rounds=1)
    )
    actual = Counter(collect_tuples(result.select("doc_id", "text")))
    assert result.dtypes == docs.dtypes
    assert (
        Counter(clean + make_edge_case_rows()[6:12])
        <= actual
        <= Counter(clean + make_edge_case_rows())
    )


def test_keeps_all_rows_when_labels_are_empty(spark):
    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    config = CoTrainingConfig(rounds=1)
    result = classify_documents(
        documents(spark, make_edge_case_rows()), empty_labels, junk(), config
    )
    assert collect_tuples(result.select("score", "keep")) == [(0.5, True)] * len(
        make_edge_case_rows()
    )
    assert (
        classify_documents(documents(spark, []), empty_labels, junk(), config).count()
        == 0
    )
