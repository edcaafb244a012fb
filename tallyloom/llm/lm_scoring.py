"""Score documents with a context-mixing language model and a unigram baseline.

Both tokenize text into words, with A to Z lowercased, followed by one end token. The model's
contexts and the vocabulary are unbounded, so the most frequent entries of each are broadcast and
the rest are joined. This also keeps hot keys out of the joins.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import sizes_to_offsets, release_free_memory
from tallyloom.llm.context_mixing import Mixer, Predictors, Script
from tallyloom.llm.context_tables import (
    MODEL_BLOCK_BYTES,
    KnownOdds,
    iter_block_log_odds,
    count_grams,
    count_words,
    repartition_by_key,
    compute_frequent_gram_odds,
    lookup_rare_gram_odds,
    find_rare_grams,
    partition_count_for_groups,
    iter_word_blocks,
)
from tallyloom.llm.corpus import (
    limit_arrow_batches,
    share,
    materialize_and_release,
    materialize_partitioned,
    text_or_empty,
)
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.session import temporary_settings

_DEALT_BLOCK_BYTES = 2 << 20
_MAX_BROADCAST_WORD_LENGTH = 64
_TRAINING_CHUNK_BYTES = 1 << 16
_WEIGHT_SCALE = 1 << 27


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model: predictors, their n-gram log-odds and the mixer's initial state."""

    predictors: Predictors
    odds: Callable[[np.ndarray], np.ndarray]
    mixer: Mixer

    def bits(self, script: Script) -> np.ndarray:
        """Return the negative log-likelihood, in bits, of each document in a block."""
        return self.mixer.read(script, self.predictors.evidence(script, self.odds))[0]


@dataclass(frozen=True)
class Blocks:
    """Document blocks, with broadcast odds for `frequent` n-grams and per-block `rare` odds.

    There are `count` blocks, and the first `taught` hold the training documents. The deduplicated
    `rows` are bucketed by block, so the text is shuffled only once however often it is read.
    """

    rows: DataFrame
    count: int
    taught: int
    predictors: Predictors
    frequent: Broadcast[KnownOdds]
    rare: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        predictors: Predictors,
        frequent_grams: int,
        vocabulary: DataFrame | None = None,
    ) -> "Blocks":
        """Hash-partition documents into blocks and compute their n-gram odds.

        Held-out rows get separate blocks, so they never affect how training rows are assigned.
        `vocabulary` is an optional precomputed `count_words` result for the training rows.
        """
        spark = df.sparkSession
        sizes = dict(
            df.groupBy("held_out").agg(F.sum(F.octet_length("text") + 64)).collect()
        )
        n_held_out, n_train = (
            sizes.get(flag, 0) // _DEALT_BLOCK_BYTES + 1 for flag in (True, False)
        )
        # With one n-gram partition per block, each holds about as many n-grams as a block.
        n_blocks = n_held_out + n_train
        n_tasks = partition_count_for_groups(df, n_blocks)
        train_df = df.filter(~F.col("held_out"))
        counts = materialize_partitioned(
            count_grams(train_df, predictors, n_blocks, vocabulary), "part", n_tasks
        )
        frequent_odds = compute_frequent_gram_odds(counts, frequent_grams)
        odds_bc = share(
            spark, KnownOdds.of(materialize_and_release(frequent_odds).toArrow())
        )

        row_hash = F.xxhash64("doc_id", "text")
        block = F.when(
            F.col("held_out"), n_train + F.pmod(row_hash, n_held_out)
        ).otherwise(F.pmod(row_hash, n_train))
        df = materialize_partitioned(
            _assign_blocks(df.withColumn("block", block), n_blocks), "block", n_tasks
        )
        rare_grams = find_rare_grams(df.groupBy("block"), predictors, odds_bc, n_blocks)
        # Odds have low cardinality but rarely repeat in runs, so they need an entropy coder.
        with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            rare_odds = materialize_and_release(
                lookup_rare_gram_odds(rare_grams, counts, n_blocks)
            )
        return cls(df, n_blocks, n_train, predictors, odds_bc, rare_odds)

    def apply(
        self, n_blocks: int, odds_col: str, func: Callable, schema: str
    ) -> DataFrame:
        """Apply `func` to each of the first `n_blocks` blocks, using the odds in `odds_col`.

        `func` receives a block's rows and a function that takes all of the block's `Script` objects
        and yields the log-odds for each. Rows are deduplicated, carry a `count` column, and arrive
        in an order that is independent of the input order.
        """
        predictors = self.predictors
        odds_bc = self.frequent

        def process_block(docs: pa.Table, rare_odds: pa.Table) -> pa.Table:
            def iter_log_odds(scripts: list[Script]) -> Iterator[np.ndarray]:
                return iter_block_log_odds(
                    scripts, predictors, odds_bc.value, rare_odds, odds_col
                )

            release_free_memory()
            return func(docs.sort_by("lot"), iter_log_odds)

        in_range = F.col("block") < n_blocks
        rare_odds = repartition_by_key(
            self.rare.filter(in_range).select("block", "part", odds_col),
            "block",
            self.count,
        )
        cogrouped = (
            self.rows.filter(in_range)
            .groupBy("block")
            .cogroup(rare_odds.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, schema)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    predictors: Predictors = Predictors(),
    frequent_words: int = 1 << 18,
    frequent_grams: int = 1 << 20,
) -> DataFrame:
    """Score every row, training only on rows where `held_out` is false or null.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under add-one smoothed unigrams), `score` (under the model) and
    the model's `bits_per_byte`, counting one terminator byte per token. `frequent_words` and
    `frequent_grams` limit the broadcast sizes: they affect the query plan, never the result.

    Null, empty or blank text yields only the end token. Duplicate rows are each scored and counted.
    `doc_id` is only used to assign rows to the blocks that train the mixer, and may be null. With
    no training data, no token is known and the base score is 0. Other columns are ignored, and
    empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    df = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    df = df.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": text_or_empty()}
    )
    train_df = df.filter(~F.col("held_out"))
    vocabulary = Lookup.of(count_words(train_df), "word")
    n_end_tokens = train_df.count()
    n_words, n_distinct = vocabulary.rows.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct + (n_end_tokens > 0)

    blocks = Blocks.of(df, predictors, frequent_grams, vocabulary.rows)
    mixer = train_mixer(blocks, predictors)
    short_words = vocabulary.rows.filter(
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    scored = _read(
        blocks, mixer, _select_most_frequent(short_words, frequent_words).toArrow()
    )
    scored = materialize_and_release(
        scored.withColumn("row", F.monotonically_increasing_id())
    )

    # Sum in fixed point so that the result is independent of row order. Two longs preserve the
    # full precision of a weight and are much cheaper than a decimal.
    weight = F.log10(F.col("count") + 1) * _WEIGHT_SCALE
    high_bits = weight.cast("long")
    low_bits = ((weight - high_bits) * _WEIGHT_SCALE).cast("long")
    weight_sum = (F.sum(high_bits) + F.sum(low_bits) / _WEIGHT_SCALE) / _WEIGHT_SCALE
    rare_totals = (
        lookup_join(scored.select("row", F.explode("rare").alias("word")), vocabulary)
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), weight_sum.alias("rare_weight"))
    )
    total_weight = (
        F.col("weight") + F.zeroifnull("rare_weight") + math.log10(n_end_tokens + 1)
    )
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            total_weight - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )


def train_mixer(blocks: Blocks, predictors: Predictors) -> Mixer:
    """Fit the mixer's initial state on all training documents.

    Each block trains a mixer sequentially over its documents, using leave-one-out counts so that
    each byte is treated as unseen. The final states are averaged, weighted by block size in bytes.
    """
    untrained = Mixer.untrained(len(predictors))

    def train_block(docs: pa.Table, iter_log_odds: Callable) -> pa.Table:
        mixer = untrained
        texts = docs["text"].combine_chunks()
        scripts = list(map(Script.of, iter_word_blocks(texts, _TRAINING_CHUNK_BYTES)))
        for batch in zip(scripts, iter_log_odds(scripts)):
            mixer = mixer.learn(*batch)
        state = np.append(mixer.weights, mixer.corrections).astype(float)
        n_bytes = (pc.binary_length(texts).to_numpy() + 1) @ docs["count"].to_numpy()
        indices = np.arange(len(state))
        return pa.table(
            {"place": indices, "value": state, "size": np.full_like(indices, n_bytes)}
        )

    schema = "place long, value double, size long"
    states = blocks.apply(blocks.taught, "unseen_odds", train_block, schema)
    # Sum as exact decimals so that the average is independent of block order.
    weighted_sum = F.sum((F.col("value") * F.col("size")).cast("decimal(38,9)")).cast(
        "double"
    )
    averaged = states.groupBy("place").agg((weighted_sum / F.sum("size")).alias("mean"))
    means = sorted(materialize_and_release(averaged).collect())
    if not means:
        return untrained
    weights, corrections = np.split(
        np.float32([m for _, m in means]), [untrained.weights.size]
    )
    return Mixer(weights.reshape(untrained.weights.shape), corrections.reshape(8, -1))


def _assign_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    deduplicated = (
        repartition_by_key(df, "block", n_blocks).groupBy(*df.columns).count()
    )
    return deduplicated.withColumn("lot", F.xxhash64("text"))


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent rows, using a histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("count"))
    for cutoff, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            return counts.filter(bucket > cutoff)
    return counts


def _read(blocks: Blocks, mixer: Mixer, frequent_counts: pa.Table) -> DataFrame:
    """Compute each row's model cost in `bits`, frequent-word totals and list of `rare` words."""
    counts_bc = share(blocks.rows.sparkSession, frequent_counts.combine_chunks())

    def score(docs: pa.Table, iter_log_odds: Callable) -> pa.Table:
        keys = {name: docs[name] for name in ("doc_id", "held_out", "count")}
        texts = docs["text"].combine_chunks()
        return pa.table(
            keys | _score_block(texts, mixer, iter_log_odds, counts_bc.value)
        )

    distinct_scores = blocks.apply(
        blocks.count,
        "odds",
        score,
        "doc_id long, held_out boolean, count long, bits double, bytes long, "
        "n_tokens long, known long, weight double, rare array<string>",
    )
    duplicate_index = F.explode(F.sequence(F.lit(1), "count"))
    return distinct_scores.withColumn("count", duplicate_index).drop("count")


def _score_block(
    texts: pa.Array, mixer: Mixer, iter_log_odds: Callable, frequent_counts: pa.Table
) -> dict:
    blocks = list(iter_word_blocks(texts, MODEL_BLOCK_BYTES))
    scripts = list(map(Script.of, blocks))
    bits = [costs for costs, _ in map(mixer.read, scripts, iter_log_odds(scripts))]
    release_free_memory()
    word_lists = pa.concat_arrays(blocks)
    words = word_lists.flatten()
    doc_indices = word_lists.value_parent_indices().to_numpy()
    # Build the hash table on the block's words: it is much smaller than one on all frequent words.
    encoded = words.dictionary_encode()
    matches = pc.index_in(frequent_counts["word"], encoded.dictionary)
    frequent_counts = frequent_counts.select(["count"]).filter(matches.is_valid())
    codes = matches.drop_null()
    indices = np.full(len(encoded.dictionary), -1)
    indices[codes.to_numpy()] = np.arange(len(codes))
    indices = indices[encoded.indices.to_numpy()]
    weights = np.append(np.log10(frequent_counts["count"].to_numpy() + 1), 0)[indices]
    n_words = word_lists.value_lengths().to_numpy().astype(np.int64)
    n_rare = np.bincount(doc_indices[indices < 0], minlength=len(texts))
    return {
        "bits": np.concatenate(bits),
        "bytes": np.concatenate([script.sizes for script in scripts]),
        "n_tokens": n_words + 1,
        "known": n_words - n_rare,
        "weight": np.bincount(doc_indices, weights, len(texts)).astype(float),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare), words.filter(indices < 0)
        ),
    }
