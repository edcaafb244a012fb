"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per cell, a combination of one value from each dimension. Iterative
proportional fitting (raking) rescales the cell weights one dimension at a time until all marginals
match their targets, and each document is sampled with its cell's weight as the probability.
Sampling is without replacement, so effective weights are capped at 1 and the fit compensates in
other cells. See Deming and Stephan (1940), and Deville and Särndal (1992) for the bounded form.

The iterations run as Spark jobs, so dimensions may have any cardinality. They are warm-started from
a fit on a small table in which the rarer values are pooled, so few iterations are needed.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import iter_text_blocks
from tallyloom.llm.corpus import limit_arrow_batches, unique_column_name, row_as_struct
from tallyloom.llm.terms import BLOCK_BYTES, split_terms
from tallyloom.operators.columns import prevent_filter_pushdown
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import top_k
from tallyloom.sources.scratch import materialize

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "unknown"

_KEYWORD_BYTES = 6
_MAX_UNPOOLED_VALUES = 48
_MAX_FACTOR = 1e30
# A fit converges when an iteration reallocates less than this fraction of the budget. If it hits
# the iteration limit first, the remaining error is reported.
_POOLED_TOLERANCE, _POOLED_SWEEPS = 1e-10, 5_000
_TOLERANCE, _SWEEPS = 2e-4, 40
_MET, _NOTABLE_ERROR = 1e-8, 0.001


@dataclass(frozen=True)
class MixtureConfig:
    """Settings to sample about `budget_share` of all tokens, with `targets` shares per dimension.

    Values without an explicit target split the remaining share in proportion to their token count
    raised to `exponent`, so with no targets every dimension's distribution is flattened. Shares of
    values missing from the corpus are redistributed to the others.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget_share: float = 0.5
    exponent: float = 0.5
    topics: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= 1:
            raise ValueError("budget_share must lie above 0 and at most at 1")
        if any(
            share < 0 for shares in self.targets.values() for share in shares.values()
        ):
            raise ValueError("target shares cannot be negative")


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), output_col: str = "mix"
) -> DataFrame:
    """Sample rows and add an `output_col` struct of source, lang, topic, n_tokens and probability.

    Token counts and topics come from `describe_text`; to supply your own, call `fit_mixture`.

    A null source or language is treated as `unknown`. Null and empty texts have no tokens and are
    sampled like other rows in their cell. A row's random value depends only on the seed, `doc_id`
    and `text`, so duplicates are kept or dropped together. All other columns are preserved, and
    empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 11)
        / 2.0**53
    )
    annotated = docs.select(
        row_as_struct(docs.drop(output_col)).alias("row"),
        random_value.alias("lot"),
        "source",
        "lang",
        describe_text(F.col("text"), config.topics).alias("about"),
    )
    labelled = _with_labels(
        prevent_filter_pushdown(annotated, "about").select("*", "about.*"), DIMENSIONS
    )
    weighted = lookup_join(labelled, fit_mixture(labelled, DIMENSIONS, config))
    mix = F.struct(*DIMENSIONS, "n_tokens", "probability").alias(output_col)
    return weighted.filter(F.col("lot") < F.col("probability")).select("row.*", mix)


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample rows with `mix_documents`, returning only the input columns."""
    output_col = unique_column_name(docs, "mix")
    return mix_documents(docs, config, output_col).drop(output_col)


def describe_text(text: Column, n_topics: int) -> Column:
    """Return a struct with the text's word count, `n_tokens`, and a lexical `topic`.

    The topic is the hash of the text's most frequent long word modulo `n_topics`. Ties are broken
    by the larger hash, and a text with no long words gets topic 0.
    """

    @F.arrow_udf("n_tokens long, topic long")
    def describe(texts: pa.Array) -> pa.Array:
        blocks = [
            _describe_block(block, n_topics)
            for block in iter_text_blocks(texts, BLOCK_BYTES)
        ]
        return pa.StructArray.from_arrays(np.hstack(blocks), ["n_tokens", "topic"])

    return describe(text)


def fit_mixture(
    df: DataFrame, dimensions: Sequence[str], config: MixtureConfig
) -> Lookup:
    """Compute each cell's sampling `probability` by raking `n_tokens` to the configured targets.

    If a category has too few tokens to meet its target, it is kept in full and a warning is issued.
    """
    if unknown := set(config.targets) - set(dimensions):
        raise ValueError(f"No such dimension: {', '.join(sorted(unknown))}")
    grouped = _with_labels(df, dimensions).groupBy(*dimensions)
    cells = materialize(grouped.agg(F.zeroifnull(F.sum("n_tokens")).alias("n_tokens")))
    budget = config.budget_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    targets = {
        dim: _compute_token_targets(cells, dim, config, budget) for dim in dimensions
    }
    cells = cells.withColumn("weight", _pooled_weight(cells, targets, budget))

    error = _max_marginal_error(cells, targets)
    for _ in range(_SWEEPS):
        if error <= _MET * budget:
            break
        cells = cells.withColumn("before", _expected_sampled_tokens())
        for dim, target_df in targets.items():
            cells = _rescale_weights(cells, dim, target_df)
        cells = materialize(cells)
        error = _max_marginal_error(cells, targets)
        if (
            cells.agg(
                F.sum(F.abs(_expected_sampled_tokens() - F.col("before")))
            ).first()[0]
            <= _TOLERANCE * budget
        ):
            break

    if error > _NOTABLE_ERROR * budget:
        warnings.warn(
            f"The corpus misses a target by {error / budget:.1%} of the token budget"
        )
    probability = F.round(F.least("weight", F.lit(1.0)), 9).alias("probability")
    return Lookup.of(cells.select(*dimensions, probability), *dimensions)


def fit_raking_factors(
    tokens: np.ndarray,
    codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    start: float,
) -> list[np.ndarray]:
    """Fit a raking factor for each value of each dimension on an in-memory table of cells."""
    factors = [np.ones(len(target)) for target in targets]
    factors[0] *= start

    def expected_tokens() -> np.ndarray:
        return tokens * np.minimum(reduce(mul, map(np.take, factors, codes)), 1)

    for _ in range(_POOLED_SWEEPS):
        previous = expected_tokens()
        for factor, code, target in zip(factors, codes, targets):
            marginal = np.bincount(code, expected_tokens(), len(target))
            capped_target = np.minimum(target, np.bincount(code, tokens, len(target)))
            factor *= np.divide(
                capped_target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            np.minimum(factor, _MAX_FACTOR, out=factor)
        if (
            np.abs(expected_tokens() - previous).sum()
            <= _POOLED_TOLERANCE * previous.sum()
        ):
            break
    return factors


def _with_labels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    labels = {
        dim: F.coalesce(F.col(dim).cast("string"), F.lit(UNKNOWN)) for dim in dimensions
    }
    return df.withColumns(labels)


def _compute_token_targets(
    cells: DataFrame, dim: str, config: MixtureConfig, budget: float
) -> DataFrame:
    """Compute the target token count, `goal`, for each value of `dim` that has tokens."""
    configured = config.targets.get(dim, {})
    shares = F.lit([float(share) for share in configured.values()]).cast(
        "array<double>"
    )
    explicit_share = F.get(shares, _index_in(list(configured), dim))
    weight = F.when(explicit_share.isNull(), F.pow("n_tokens", config.exponent))
    marginals = (
        cells.groupBy(dim)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    explicit_sum, weight_sum = marginals.agg(
        F.zeroifnull(F.sum(explicit_share)), F.sum(weight)
    ).first()
    remainder = max(0.0, 1 - sum(configured.values())) if weight_sum else 0.0
    share = F.coalesce(explicit_share, remainder * weight / (weight_sum or 1)) / (
        explicit_sum + remainder or 1
    )
    return materialize(marginals.select(dim, (budget * share).alias("goal")))


def _pooled_weight(
    cells: DataFrame, targets: Mapping[str, DataFrame], budget: float
) -> Column:
    """Fit initial weights, pooling all but each dimension's top values into one category."""
    codes, pooled_targets = [], []
    for dim, target_df in targets.items():
        largest = dict(top_k(target_df, "goal", _MAX_UNPOOLED_VALUES, [dim]).collect())
        code = F.coalesce(_index_in(list(largest), dim), F.lit(len(largest)))
        codes.append(code)
        pooled_targets.append(
            np.array([*largest.values(), max(0, budget - sum(largest.values()))])
        )
    pooled_cells = sorted(cells.groupBy(*codes).sum("n_tokens").collect())
    *cell_codes, tokens = np.array(pooled_cells, np.int64).reshape(-1, len(codes) + 1).T
    factors = fit_raking_factors(
        tokens, cell_codes, pooled_targets, start=budget / tokens.sum() if budget else 1
    )
    return reduce(
        mul, [F.lit(factor.tolist())[code] for factor, code in zip(factors, codes)]
    )


def _rescale_weights(cells: DataFrame, dim: str, target_df: DataFrame) -> DataFrame:
    """Rescale cell weights to move one dimension's marginals toward their targets."""
    marginals = cells.groupBy(dim).agg(
        F.sum(_expected_sampled_tokens()).alias("have"), F.sum("n_tokens").alias("all")
    )
    factor = F.coalesce(F.try_divide(F.least("goal", "all"), "have"), F.lit(1.0)).alias(
        "step"
    )
    factors = Lookup.of(marginals.join(target_df, dim, "left").select(dim, factor), dim)
    weight = F.least(F.col("weight") * F.col("step"), F.lit(_MAX_FACTOR))
    return (
        lookup_join(cells, factors).withColumn("weight", weight).select(cells.columns)
    )


def _max_marginal_error(cells: DataFrame, targets: Mapping[str, DataFrame]) -> float:
    """Return the largest absolute difference, in tokens, between a marginal and its target."""
    dfs = [cells.select(F.lit(dim), dim, _expected_sampled_tokens()) for dim in targets]
    dfs += [
        target_df.select(F.lit(dim), dim, -F.col("goal"))
        for dim, target_df in targets.items()
    ]
    signed_tokens = reduce(DataFrame.union, dfs).toDF("dimension", "value", "tokens")
    errors = signed_tokens.groupBy("dimension", "value").agg(
        F.sum("tokens").alias("balance")
    )
    return errors.agg(F.max(F.abs("balance"))).first()[0] or 0


def _expected_sampled_tokens() -> Column:
    return F.col("n_tokens") * F.least("weight", F.lit(1.0))


def _index_in(values: list[str], col_name: str) -> Column:
    """Return the zero-based index of the column's value in `values`, or null if absent."""
    position = F.array_position(F.lit(values).cast("array<string>"), F.col(col_name))
    return (F.nullifzero(position) - 1).cast("int")


def _describe_block(texts: pa.Array, n_topics: int) -> np.ndarray:
    terms = split_terms(texts)
    keyword_indices = np.flatnonzero(terms.is_word & (terms.sizes >= _KEYWORD_BYTES))
    keys = terms.rows[keyword_indices] << 32 | (
        terms.hashes[keyword_indices] >> 32
    ).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    top_keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(top_keywords, keys >> 32, counts << 32 | keys & 0xFFFFFFFF)
    word_counts = np.bincount(terms.rows[terms.is_word], minlength=len(texts))
    return np.stack([word_counts, (top_keywords & 0xFFFFFFFF) % n_topics])
