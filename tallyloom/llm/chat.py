"""Deduplicate cumulative snapshots in a chat log and format the conversations for training.

Many services log the whole conversation again after every exchange. Each turn gets a rolling
prefix hash, so a conversation is a snapshot if its final hash matches a non-final hash of another
conversation. An anti join removes the snapshots before any text is shuffled.

The rolling hash is a sum of 128-bit hashes of (position, message). Running sums can be computed
across partitions, so even a very long conversation is never processed by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import count_below, text_or_empty
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.operators.ranking import with_row_numbers, with_running_totals
from tallyloom.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """Return the turn header: opening marker, role and newline."""
        return F.concat(F.lit(self.opening), self._defuse(role), F.lit("\n"))

    def body(self, text: Column) -> Column:
        """Return the turn text and closing marker, which together form the training target."""
        return F.concat(self._defuse(text), F.lit(self.closing))

    def _defuse(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so a message cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Deduplicate and format the conversations in a (`conv_id`, `turn`, `role`, `text`) log.

    Returns `conv_id`, `part`, `copies` (the number of identical conversations), `n_turns`, `text`
    and `loss_spans`: the code-point ranges [`start`, `end`) written by the trained role.
    Conversations longer than `turns_per_part` turns are split into rows numbered by `part`.

    Rows with a null `conv_id` are dropped. Null turn numbers sort first, a null role becomes
    `unknown` and null text becomes an empty string. Duplicate rows count once; distinct messages
    with the same turn number are all kept, ordered by hash. Other columns are ignored, and an
    empty log returns no rows.
    """
    deduped_lookup = Lookup.of(
        deduplicate_conversations(log_df, turns_per_part), "conv_id"
    )
    part_index = count_below(F.col("part_ends"), F.col("place"))
    turn_struct = F.struct(
        "place",
        template.header(F.col("role")).alias("header"),
        template.body(F.col("text")).alias("body"),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    parts_df = (
        lookup_join(_prepare_messages(log_df), deduped_lookup)
        .groupBy("conv_id", part_index.alias("part"), "copies")
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
    )
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    return parts_df.select(
        "conv_id",
        "part",
        "copies",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
    )


def deduplicate_conversations(
    log_df: DataFrame, turns_per_part: int = 1_000
) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and deduplicate the rest.

    Among duplicates, the smallest `conv_id` is kept. Only the sequence of roles and texts is
    compared, not the turn numbers. Also returns the number of `copies` and `part_ends`: the sort
    key (`place`) of every `turns_per_part`-th turn.
    """
    prefixes_df = materialize(_compute_prefix_hashes(_prepare_messages(log_df)))
    is_part_end = F.col("position") % turns_per_part == 0
    conversations_df = (
        prefixes_df.filter(F.col("is_last") | is_part_end)
        .groupBy("conv_id")
        .agg(
            F.max_by("prefix", "position").alias("prefix"),
            F.sort_array(F.collect_list(F.when(is_part_end, F.col("place")))).alias(
                "part_ends"
            ),
        )
        .groupBy("prefix")
        .agg(
            F.min(F.struct("conv_id", "part_ends")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    non_final_df = prefixes_df.filter(~F.col("is_last")).select("prefix").distinct()
    return conversations_df.join(non_final_df, "prefix", "left_anti").select(
        "first.*", "copies"
    )


def _prepare_messages(log_df: DataFrame) -> DataFrame:
    """Handle nulls and add `place`, each message's sort key within its conversation."""
    role = F.coalesce("role", F.lit("unknown"))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256)
    )
    return log_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct("turn", F.substring(digest, 1, 16).alias("digest")).alias("place"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _compute_prefix_hashes(messages_df: DataFrame) -> DataFrame:
    sort_keys_df = messages_df.select("conv_id", "place").distinct()
    numbered_df = with_row_numbers(
        sort_keys_df, ["place"], "position", within=["conv_id"]
    )
    hashes = {
        half: F.xxhash64(F.lit(half), "position", "place.digest").cast("decimal(28,0)")
        for half in ("high", "low")
    }
    totals_df = with_running_totals(
        numbered_df, ["position"], {**hashes, "turns": F.lit(1)}, ["conv_id"]
    )
    return totals_df.select(
        "conv_id",
        "place",
        "position",
        F.struct("running_high", "running_low").alias("prefix"),
        (F.col("position") == F.col("total_turns")).alias("is_last"),
    )


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        end = start + F.length(turn.body)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.trained, appended).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_turn).spans
