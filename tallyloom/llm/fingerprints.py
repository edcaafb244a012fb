"""Order MinHash fingerprints implemented as native Spark column expressions.

Each k-mer is tagged with its occurrence index so that repeats count. For each of many random
orderings, the few smallest k-mers are selected, sorted by text position and hashed as a tuple. Two
texts match on a tuple only if they contain its k-mers in the same order, so signature similarity
tracks edit distance rather than set overlap alone. See Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance" (2019).

One sort is reused for several orderings: the hash range is treated as a ring, and starting from
any point on it gives a uniformly random ordering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import count_below, let

WORD_SEPARATOR = r"[\x20\x09-\x0D]+"
CHARACTER_SEPARATOR = ""

# Pack the hash and position into one long so that Spark sorts them as primitives.
_POSITION_MASK = (1 << 30) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Build signatures of `permutations * rotations` hashes, each over `tuple_size` ordered k-mers.

    A k-mer is `k` consecutive tokens. Text is tokenized by splitting on the `separator` regex: use
    `WORD_SEPARATOR`, or `CHARACTER_SEPARATOR` for languages written without spaces.
    """

    k: int = 2
    tuple_size: int = 2
    permutations: int = 4
    rotations: int = 16
    separator: str = WORD_SEPARATOR

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.permutations, self.rotations) < 1:
            raise ValueError(
                "k, tuple_size, permutations and rotations must be positive"
            )

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an integer array.

        A text with fewer than `k` tokens is treated as a single k-mer, so null, empty and blank
        texts all have the same signature.
        """
        tokens = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), self.separator), ""
        )
        return let(let(tokens, self._kmers), self._sketch)

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                *[F.get(tokens, i + offset) for offset in range(self.k)]
            ),
        )

    def _sketch(self, kmers: Column) -> Column:
        def hash_tuples(indexed: Column, seed: Column) -> Column:
            rehashed = F.transform(indexed, lambda item: _rehash(item, seed))
            return let(F.sort_array(rehashed), lambda ring: self._tuples(ring, kmers))

        seeds = F.sequence(F.lit(1), F.lit(self.permutations))
        return let(
            _number_occurrences(kmers),
            lambda indexed: F.flatten(
                F.transform(seeds, lambda seed: hash_tuples(indexed, seed))
            ),
        )

    def _tuples(self, ring: Column, kmers: Column) -> Column:
        """For each rotation, hash the next `tuple_size` k-mers on the ring in text order."""

        def hash_from(start: Column) -> Column:
            smallest = [
                ring[(start + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            ]
            positions = F.sort_array(F.array(*map(_position, smallest)))
            return F.hash(F.transform(positions, lambda position: kmers[position]))

        spacing = 2**64 // self.rotations
        points = F.array(
            *[F.lit(rotation * spacing - 2**63) for rotation in range(self.rotations)]
        )
        return F.transform(
            F.transform(points, lambda point: count_below(ring, point)), hash_from
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `signature` column computed from `text`, replacing any existing column of that name.

    Rows are processed independently, so duplicates, null ids and empty DataFrames pass through.
    """
    return docs.withColumn("signature", hasher.signature(F.col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    matches = F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per hash."""
    digits = F.transform(
        signature, lambda value: F.right(F.lpad(F.hex(value), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _number_occurrences(kmers: Column) -> Column:
    """Hash each k-mer with its occurrence index and pack the result with its text position."""

    def number_runs(items: Column, starts: Column) -> Column:
        def number_run(start: Column, end: Column) -> Column:
            run = F.slice(items, start + 1, F.coalesce(end, F.size(items)) - start)
            return F.transform(run, lambda item, occurrence: _rehash(item, occurrence))

        return F.flatten(
            F.zip_with(starts, F.slice(starts, 2, F.size(starts)), number_run)
        )

    def number_sorted_kmers(items: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(items) - 1),
            lambda i: (i == 0) | (items[i - 1] < _hash(items[i])),
        )
        return let(starts, lambda starts: number_runs(items, starts))

    packed = F.transform(kmers, lambda kmer, position: _hash(kmer).bitwiseOR(position))
    return let(F.sort_array(packed), number_sorted_kmers)


def _rehash(item: Column, salt: Column) -> Column:
    return _hash(F.xxhash64(_hash(item).bitwiseOR(salt))).bitwiseOR(_position(item))


def _hash(item: Column) -> Column:
    return item.bitwiseAND(~_POSITION_MASK)


def _position(item: Column) -> Column:
    return item.bitwiseAND(_POSITION_MASK)
