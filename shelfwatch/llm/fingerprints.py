"""Document fingerprints based on a homomorphic multiset hash, using only built-in Spark functions.

Each paragraph is hashed to a vector of ``NUM_LANES`` integers, and a document's fingerprint is
their sum modulo ``2 ** 32``. It ignores paragraph order, counts duplicate paragraphs, and supports
incremental inserts and deletes without reading the rest of the text. This is the additive
construction of Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997).

Each lane holds plus or minus the square root of the paragraph's length. Vectors of different
paragraphs are nearly orthogonal, so the dot product of two fingerprints estimates the number of
characters in their shared paragraphs. Different multisets collide in a single lane with probability
at most 1/2, so accidental collisions across all lanes are negligible. The hash is not
cryptographically secure.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 128

_NUM_64BIT_WORDS = NUM_LANES // 64


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text as an ``array<int>``.

    Paragraphs are non-empty lines, delimited by LF or CRLF. A text that is null or has no
    paragraphs gets an all-zero fingerprint.
    """
    normalized_text = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    paragraphs = F.array_remove(F.split(normalized_text, "\n"), "")

    def hash_paragraph(paragraph: Column) -> Column:
        signs = F.array(
            *(
                F.xxhash64(F.lit(word_index), paragraph)
                for word_index in range(_NUM_64BIT_WORDS)
            )
        )
        # An odd weight is coprime to the modulus, so it takes 2 ** 32 repeats to wrap to zero.
        weight = F.floor(F.sqrt(F.length(paragraph))).bitwiseOR(1)
        return F.struct(signs.alias("signs"), weight.alias("weight"))

    def add_paragraph(acc: Column, paragraph_hash: Column) -> Column:
        def update_lane(total: Column, lane: Column) -> Column:
            bit = F.getbit(
                paragraph_hash["signs"][F.shiftright(lane, 6)], lane.bitwiseAND(63)
            )
            return total + (2 * bit - 1) * paragraph_hash["weight"]

        return F.transform(acc, update_lane)

    zeros = F.array_repeat(F.lit(0).cast("long"), NUM_LANES)
    return F.transform(
        F.aggregate(F.transform(paragraphs, hash_paragraph), zeros, add_paragraph),
        _wrap_to_int32,
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of each row's ``text`` without a shuffle. See :func:`fingerprint`."""
    return docs_df.withColumn("fingerprint", fingerprint("text"))


def insert_paragraphs(current: Column | str, paragraphs: Column | str) -> Column:
    """Update a fingerprint to reflect inserting the given paragraphs at any position."""
    return F.zip_with(
        current,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def delete_paragraphs(current: Column | str, paragraphs: Column | str) -> Column:
    """Update a fingerprint to reflect deleting one occurrence of each given paragraph."""
    return F.zip_with(
        current,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def combine_fingerprints(
    fingerprints_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one ``fingerprint`` per group, for example to verify a copied shard.

    Rows are pre-aggregated per partition. An empty table has the all-zero fingerprint.
    """
    lane_sums = [
        F.coalesce(
            F.sum(F.col("fingerprint")[lane].cast("decimal(20)")) % (1 << 32), F.lit(0)
        )
        for lane in range(NUM_LANES)
    ]
    lanes = F.transform(F.array(*lane_sums).cast("array<long>"), _wrap_to_int32)
    return fingerprints_df.groupBy(*keys).agg(lanes.alias("fingerprint"))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of two texts' characters that are in shared paragraphs, from 0 to 1.

    Equal fingerprints give exactly 1. The standard error is below ``NUM_LANES ** -0.5``.
    """

    def sum_over_lanes(func: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: func(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    distance = F.try_divide(
        sum_over_lanes(lambda a, b: (a - b) * (a - b)),
        sum_over_lanes(lambda a, b: a * a + b * b),
    )
    return F.greatest(1 - F.coalesce(distance, F.lit(0.0)), F.lit(0.0))


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(lanes, lambda lane: F.right(F.hex(lane + (1 << 33)), F.lit(8)))
    return F.lower(F.array_join(digits, ""))


def _wrap_to_int32(total: Column) -> Column:
    """Truncate a ``bigint`` to its low 32 bits and return it as a signed ``int``."""
    return F.shiftright(F.shiftleft(total, 32), 32).cast("int")
