"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row doc variant count group size rank place shard slot leader fingerprint signature repeats "
    "spans found kept all mix topic n_tokens views example score keep held_out start offset a.b"
).split()

_SYLLABLES = "ka lo mi ne ru sa té vo wi zü an el or is um".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with short words occurring most often."""

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        return rng.choice([word] * 9 + [word.capitalize()]) + rng.choice(
            [""] * 12 + [",", ".\n"]
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, blanks, long or repetitive text, and duplicates."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    return [
        (-5, generate_text(rng, 30)),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ÉCOLE Two 中文 😀 \x00 <|endoftext|>"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text),
        (8, generate_text(rng, 40)),
        (8, f"{generate_text(rng, 10)} {duplicate_text}"),
        (9, generate_text(rng, 30_000)),
        (10, "a" * 150_000),
        (11, "ha " * 9_000 + "a" * 70),
        (None, duplicate_text),
        (None, generate_text(rng, 20)),
        (2**62 + 1, duplicate_text.upper()),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text), with some null `source` and `lang`."""
    records = [
        (
            doc_id,
            text,
            ["en", "de", None][len(text or "") % 3],
            [None, "web"][bool(text)],
            None,
        )
        for doc_id, text in rows
    ]
    return make_df(spark, SCHEMA, records).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
