"""Tests for baseline scores against reference counts, and for the language model on held-out text."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import context_tables
from tallyloom.llm.arrays import split_words
from tallyloom.llm.context_mixing import Counts, Mixer, Predictors, Script
from tallyloom.llm.context_tables import (
    KnownOdds,
    iter_block_log_odds,
    count_grams,
    compute_frequent_gram_odds,
)
from tallyloom.llm.lm_scoring import Blocks, LanguageModel, score_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    executed_plans,
    get_shuffled_columns,
    collect_tuples,
)

PREDICTORS = Predictors()
HELD_OUT = "doc_id % 4 = 0"


def compute_baseline_scores(rows):
    tokenized = [
        (i, i is not None and i % 4 == 0, (t or "").encode().lower().split())
        for i, t in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized
        if not held_out
        for token in [*words, None]
    )
    total = counts.total()
    for doc_id, held_out, words in tokenized:
        token_counts = [counts[token] for token in [*words, None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def make_script(*texts):
    return Script.of(split_words(pa.array(texts)))


def gather_block_evidence(predictors, block, counts, is_frequent):
    frequent_grams = counts.grams[is_frequent]
    rare_grams = counts.grams[~is_frequent]
    frequent_odds = KnownOdds(
        pa.table({"gram": frequent_grams, "odds": counts.log_odds(frequent_grams)})
    )
    rare_odds = pa.table({"part": [0], "odds": [counts.log_odds(rare_grams).tobytes()]})
    return next(
        iter_block_log_odds([block], predictors, frequent_odds, rare_odds, "odds")
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def model():
    counts = PREDICTORS.count(make_script(generate_text(random.Random(10), 30_000)))
    return LanguageModel(PREDICTORS, counts.log_odds, Mixer.untrained(len(PREDICTORS)))


def test_baseline_scores_match_reference_on_edge_cases(spark, either_scale):
    rng = random.Random(11)
    rows = (
        make_edge_case_rows()
        + [(doc_id, generate_text(rng, 50)) for doc_id in range(20, 60)]
        + [(64, "new " * 99)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    scores = score_documents(
        docs, F.expr(HELD_OUT), PREDICTORS, frequent_words=20
    ).toArrow()
    assert_rows_equal(
        scores.drop_columns(["score", "bits_per_byte"]), compute_baseline_scores(rows)
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_texts_and_counts_are_shuffled_once(spark, either_scale):
    # Synthetic test data.
    rows = [
        (1, "kalo mine"),
        (1, "ru"),
        (2, None),
        (None, "kalo"),
        (None, None),
        (4, ""),
    ] * 2
    with executed_plans(spark) as plans:
        scores = score_documents(
            documents(spark, rows), F.expr(HELD_OUT), frequent_grams=5
        )
        assert_rows_equal(
            scores.drop("score", "bits_per_byte"), compute_baseline_scores(rows)
        )
    shuffles = Counter(
        name
        for plan in plans
        for columns in get_shuffled_columns(plan)
        for name in columns
    )
    assert (shuffles["text"], shuffles["uses"]) == (1, 1)


def test_held_out_noise_scores_worse_than_prose_and_does_not_affect_training(spark):
    rng = random.Random(12)
    rows = [(doc_id, generate_text(rng, 200)) for doc_id in range(1, 400)]
    noise = [(1_000, "".join(rng.sample(rows[0][1], len(rows[0][1]))))]

    def compute_bits_per_byte(docs):
        scores = score_documents(docs, F.expr(HELD_OUT), PREDICTORS)
        return dict(collect_tuples(scores.select("doc_id", "bits_per_byte")))

    with_noise = compute_bits_per_byte(documents(spark, rows + noise).repartition(3))
    assert with_noise.pop(1_000) > 6
    assert max(with_noise.values()) < 2.4
    assert compute_bits_per_byte(documents(spark, rows)) == pytest.approx(
        with_noise, rel=1e-6
    )


def test_unseen_contexts_have_zero_log_odds(model):
    digits = "".join(random.Random(16).choices("0123456789", k=250))
    assert not PREDICTORS.evidence(make_script(digits), model.odds)[:, 0, 1:250].any()


def test_joined_and_broadcast_contexts_give_same_scores(spark):
    rng = random.Random(17)
    docs = documents(spark, [(doc_id, generate_text(rng, 80)) for doc_id in range(40)])
    joined, broadcast = (
        dict(
            collect_tuples(
                score_documents(docs, F.expr(HELD_OUT), **kwargs).select(
                    "doc_id", "score"
                )
            )
        )
        for kwargs in ({"frequent_grams": 50}, {})
    )
    assert joined == broadcast


def test_rare_contexts_round_trip_through_packed_storage(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.llm.lm_scoring._DEALT_BLOCK_BYTES", 8_000)
    rng = random.Random(19)
    rows = [(doc_id, generate_text(rng, 80).lower()) for doc_id in range(60)]
    docs = documents(spark, rows).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "text"
    )
    blocks = Blocks.of(docs, PREDICTORS, 50)
    mixer = Mixer.untrained(len(PREDICTORS))
    assert blocks.count > 3 and blocks.rare.count() <= blocks.count * (blocks.count + 1)

    def score_block(block, get_evidence):
        scripts = [
            Script.of(split_words(pa.array([text])))
            for text in block["text"].to_pylist()
        ]
        bits = [
            costs[0] for costs, _ in map(mixer.read, scripts, get_evidence(scripts))
        ]
        return pa.table({"doc_id": block["doc_id"], "bits": bits})

    counts = PREDICTORS.count(
        make_script(*[text for doc_id, text in rows if doc_id % 4])
    )
    reference_model = LanguageModel(PREDICTORS, counts.log_odds, mixer)
    expected = [
        (doc_id, reference_model.bits(make_script(text))[0]) for doc_id, text in rows
    ]
    assert_rows_equal(
        blocks.apply(blocks.count, "odds", score_block, "doc_id long, bits double"),
        expected,
    )


def test_log_odds_lookup_peak_memory_is_under_twice_output_size():
    text = generate_text(random.Random(20), 100_000)
    counts = PREDICTORS.count(make_script(text))
    frequent_grams = counts.grams[counts.uses > 1]
    rare_grams = counts.grams[counts.uses == 1]
    frequent_odds = KnownOdds(
        pa.table({"gram": frequent_grams, "odds": counts.log_odds(frequent_grams)})
    )
    rare_odds = pa.table({"part": [0], "odds": [counts.log_odds(rare_grams).tobytes()]})
    expected = PREDICTORS.evidence(make_script(text), counts.log_odds)
    actual = []
    # Trailing padding has zero log-odds.
    expected.reshape(len(PREDICTORS), -1, 8)[:, make_script(text).sizes[0] :] = 0

    def collect_log_odds():
        actual.extend(
            iter_block_log_odds(
                [make_script(text)], PREDICTORS, frequent_odds, rare_odds, "odds"
            )
        )

    assert measure_peak_memory(collect_log_odds) < 2 * expected.nbytes
    assert np.array_equal(actual, [expected])


def test_short_contexts_share_one_lookup(monkeypatch):
    block = make_script(generate_text(random.Random(28), 5_000))
    lookup_sizes = []
    original_find = context_tables._find
    counts = PREDICTORS.count(block)

    def find_spy(keys, tables, level=0):
        if level == 0:
            lookup_sizes.append(len(keys))
        return original_find(keys, tables, level)

    frequent_odds = KnownOdds(
        pa.table({"gram": counts.grams, "odds": counts.log_odds(counts.grams)})
    )
    args = (
        [block],
        PREDICTORS,
        frequent_odds,
        pa.table({"part": [0], "odds": [b""]}),
        "odds",
    )
    # Warm up before patching, since the first call also builds the lookup tables.
    next(iter_block_log_odds(*args))
    monkeypatch.setattr(context_tables, "_find", find_spy)
    next(iter_block_log_odds(*args))
    assert sum(lookup_sizes) == 2 * len(block.data)


@pytest.mark.parametrize("orders", [(), (8,), (2, 3, 5), (6, 1, 6), (7, 1, 8, 4, 4)])
@pytest.mark.parametrize("known", [0, 0.7, 1])
def test_log_odds_are_independent_of_frequent_rare_split(orders, known):
    predictors = Predictors(orders)
    block = make_script(
        generate_text(random.Random(29), 15_000),
        "",
        "größe 日本語",
        "\0" * 9,
        "a" * 700,
    )
    counts = predictors.count(block)
    is_frequent = np.random.default_rng(30).random(len(counts.grams)) < known
    expected = predictors.evidence(block, counts.log_odds)
    expected.reshape(len(predictors), -1, 8)[:, block.data == ord("\t")] = 0
    assert np.array_equal(
        gather_block_evidence(predictors, block, counts, is_frequent), expected
    )


def test_depth_is_capped_byte_offset_within_word():
    lengths = [*range(1, 300), 1_000]
    block = make_script(" ".join("a" * length for length in lengths))
    expected = [min(depth, 255) for length in lengths for depth in range(length + 1)]
    assert block.depth[: len(expected)].tolist() == expected


@pytest.mark.parametrize("orders", [(), (2, 8, 5)])
def test_gram_counts_from_vocabulary_match_counts_from_texts(spark, orders):
    predictors = Predictors(orders)
    texts = [
        "",
        " ",
        "only",
        "opening b b",
        "b größe\n日本語 \0",
        "a" * 700 + " " + "a" * 9,
        "b",
    ]
    counts_df = count_grams(
        documents(spark, list(enumerate(texts))).coalesce(2), predictors, 64
    )
    partitions = counts_df.toArrow().sort_by("part").select(["grams", "uses"])
    counts = [
        np.frombuffer(b"".join(column.to_pylist()), np.int64)
        for column in partitions.columns
    ]
    assert np.array_equal(counts, predictors.count(make_script(*texts)))


def test_counting_does_not_copy_gram_array():
    block = make_script(generate_text(random.Random(21), 100_000))
    assert (
        measure_peak_memory(lambda: PREDICTORS.count(block))
        < 1.5 * PREDICTORS.grams(block).nbytes
    )


def test_counting_does_not_materialize_full_gram_array():
    block = make_script(generate_text(random.Random(24), 100_000))
    assert (
        measure_peak_memory(lambda: PREDICTORS.count(block))
        < PREDICTORS.grams(block).nbytes
    )


@pytest.mark.parametrize("orders", [(), (8,), (2, 3, 5), (7, 1, 8, 4, 4)])
def test_gram_counts_match_brute_force(orders):
    predictors = Predictors(orders)
    block = make_script(
        generate_text(random.Random(25), 5_000), "", "größe 日本語 \0", "a" * 700
    )
    grams = predictors.grams(block)[:, block.data != ord("\t")]
    assert np.array_equal(predictors.count(block), np.unique(grams, return_counts=True))


@pytest.mark.parametrize("limit", [0, 500, 10**6])
def test_counts_have_one_row_per_partition_and_yield_most_frequent_grams(spark, limit):
    rng = random.Random(26)
    texts = [generate_text(rng, 80).lower() for _ in range(20)]
    counts_df = count_grams(
        documents(spark, list(enumerate(texts))).coalesce(2), PREDICTORS, 4
    )
    assert counts_df.count() == 4
    reference = PREDICTORS.count(make_script(*texts))
    frequent_odds = (
        compute_frequent_gram_odds(counts_df, limit).toArrow().sort_by("gram")
    )
    max_grams = min(limit, len(reference.grams))
    assert max_grams // 2 <= len(frequent_odds) <= max_grams
    is_frequent = reference.uses >= min(
        frequent_odds["count"].to_pylist(), default=math.inf
    )
    grams = reference.grams[is_frequent]
    expected = [
        grams,
        reference.uses[is_frequent],
        reference.log_odds(grams),
        reference.log_odds(grams, 1),
    ]
    assert np.array_equal(frequent_odds.columns, expected)


def test_mixer_learn_and_read_produce_same_state(model):
    block = make_script(
        *(generate_text(random.Random(27), num_words) for num_words in (5, 400, 90))
    )
    evidence = PREDICTORS.evidence(block, model.odds)
    after_learn, (_, after_read) = model.mixer.learn(block, evidence), model.mixer.read(
        block, evidence
    )
    assert not np.array_equal(after_learn.weights, model.mixer.weights)
    assert np.array_equal(after_learn.weights, after_read.weights)
    assert np.array_equal(after_learn.corrections, after_read.corrections)


def test_merged_counts_match_sort_based_aggregation():
    rng = random.Random(22)
    small, large = (
        PREDICTORS.count(make_script(generate_text(rng, num_words)))
        for num_words in (30, 900)
    )
    for pair in ((small, large), (large, small), (small, small)):
        assert np.array_equal(Counts.plus(*pair), Counts.total(pair))


@pytest.mark.parametrize("known", [0, 1, 2, 100_000])
def test_lookup_finds_exactly_the_known_grams(known):
    grams = np.random.default_rng(23).integers(-(2**63), 2**63, 200_000)
    indices = KnownOdds(pa.table({"gram": grams[:known]})).places(grams)
    assert indices.tolist() == [*range(known), *[-1] * (len(grams) - known)]


def test_long_texts_train_the_mixer(spark):
    rng = random.Random(18)
    long_texts = [generate_text(rng, 4_000) for _ in range(9)]
    short_text = generate_text(rng, 30)
    docs = documents(
        spark,
        [(0, short_text), *[(4 * i + 1, text) for i, text in enumerate(long_texts)]],
    )
    held_out_row = score_documents(docs, F.expr(HELD_OUT)).filter("held_out").first()
    log_odds = PREDICTORS.count(make_script(*long_texts)).log_odds
    (untrained_bits,) = LanguageModel(PREDICTORS, log_odds, Mixer.untrained(4)).bits(
        make_script(short_text)
    )
    assert min(map(len, long_texts)) > 16_384 and len(short_text.encode()) < 250
    assert -held_out_row.score / math.log10(2) < 0.99 * untrained_bits


def test_log_odds_depend_only_on_preceding_bits(model):
    texts = ("kalo mib ne", "kalo mic ru")
    first, second = (
        PREDICTORS.evidence(make_script(text), model.odds) for text in texts
    )
    through_first_differing_bit = (slice(None), 0, slice(len("kalo mib")))
    assert np.array_equal(
        first[through_first_differing_bit], second[through_first_differing_bit]
    )
    assert not np.array_equal(first, second)


def test_untrained_mixer_averages_predictors(model):
    data = np.frombuffer(b"kalo mine \n", np.uint8)
    log_odds = (
        PREDICTORS.evidence(make_script("kalo mine"), model.odds)[
            :, 0, : len(data)
        ].mean(axis=0)
        / 12
    )
    probabilities = 1 / (
        1 + np.exp(np.where(np.unpackbits(data).reshape(-1, 8), -log_odds, log_odds))
    )
    assert model.bits(make_script("kalo mine")) == pytest.approx(
        [-np.log2(probabilities).sum()], abs=1e-3
    )


def test_mixer_adapts_online_and_resets_between_documents(model):
    unseen_text = "0123456789 " * 23
    first_bits, repeated_bits, last_bits = model.bits(
        make_script(unseen_text, unseen_text * 50, unseen_text)
    )
    assert repeated_bits < 0.8 * 50 * first_bits and last_bits == pytest.approx(
        first_bits
    )


def test_handles_empty_training_set(spark):
    scores = score_documents(
        documents(spark, [(4, "a b")]), F.expr(HELD_OUT), PREDICTORS
    )
    assert_rows_equal(scores, [(4, True, 3, 0, 0, 0.0, -40 * math.log10(2), 8.0)])
    assert (
        score_documents(documents(spark, []), F.expr(HELD_OUT), PREDICTORS).count() == 0
    )
