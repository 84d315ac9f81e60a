"""One-permutation b-bit MinHash as native column expressions, with no Python UDFs or shuffles.

Follows Li, Owen and Zhang (2012), with the densification of Shrivastava (2017) and
the b-bit estimator of Li and König (2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybrief.llm.expressions import bind_once, window_hashes, split_words

# Empty bins are probed in rounds that double in length, because an expression cannot exit a loop early.
_FIRST_PROBES = 4
# Total probe budget per bin. Even with only one non-empty bin, the probability of missing it is below e^-64.
_PROBES_PER_BIN = 64


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of `bins` values with `bits` bits each, over shingles of `shingle_words` lowercased words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins must be a power of two, bits one up to 16, and together they must fill 64 bits"
            )

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add a `fingerprint` column computed from each row's `text`. Duplicate rows are preserved."""
        return docs.withColumn("fingerprint", self.fingerprint(col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of a whole text, packed into an array of 64-bit integers.

        A text shorter than `shingle_words` forms a single shingle. Null, empty and blank texts therefore
        share one fingerprint, which is dissimilar to that of any other text.
        """
        hashes = bind_once(
            split_words(lower(text)),
            lambda words: window_hashes(words, self.shingle_words),
        )
        minima = bind_once(sort_array(hashes), self._bin_minima)
        return bind_once(bind_once(minima, self._densify), self._pack)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two shingle sets from their fingerprints.

        The estimate is corrected for distinct minima colliding in their low bits, which has probability 2^-bits.
        """
        low_bit_mask = lit(
            sum(1 << offset for offset in range(0, 63, self.bits))
            - (self.bits == 1) * 2**63
        )

        def count_mismatched_bins(left_packed: Column, right_packed: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_packed.bitwiseXOR(right_packed), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, value: Column) -> Column:
        """Return the bin index from a hash's top bits, so that sorting hashes also groups them by bin."""
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin."""
        first_per_bin = F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

        def pad_empty_bins(minima: Column) -> Column:
            def prepend_nulls(value: Column, i: Column) -> Column:
                gap = (
                    self._bin(value)
                    - coalesce(self._bin(get(minima, i - 1)), lit(-1))
                    - 1
                )
                return concat(array_repeat(lit(None).cast("long"), gap), array(value))

            return flatten(transform(minima, prepend_nulls))

        return bind_once(first_per_bin, pad_empty_bins)

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its hashed probe sequence.

        The sequence depends only on the bin index, so two texts copy from the same bin where possible.
        Values are rehashed with the bin index; otherwise all bins copying a value would collide together.
        """
        n_rounds = (self.bins * _PROBES_PER_BIN // _FIRST_PROBES).bit_length()

        def probe(bin_index: Column, first_attempt: Column) -> Column:
            attempts = sequence(first_attempt, 2 * first_attempt - 1)
            return aggregate(
                attempts,
                lit(None).cast("long"),
                lambda acc, attempt: coalesce(
                    acc, get(minima, self._bin(xxhash64(bin_index, attempt)))
                ),
            )

        def fill_bin(bin_index: Column) -> Column:
            later_rounds = aggregate(
                lit(
                    [_FIRST_PROBES << round_index for round_index in range(1, n_rounds)]
                ),
                lit(None).cast("long"),
                lambda acc, first_attempt: coalesce(
                    acc, probe(bin_index, first_attempt)
                ),
            )
            return xxhash64(
                coalesce(
                    get(minima, bin_index),
                    probe(bin_index, lit(_FIRST_PROBES)),
                    later_rounds,
                ),
                bin_index,
            )

        return transform(sequence(lit(0), lit(self.bins - 1)), fill_bin)

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(first_bin: Column) -> Column:
            return aggregate(
                sequence(first_bin, first_bin + bins_per_long - 1),
                lit(0).cast("long"),
                lambda acc, i: shiftleft(acc, self.bits)
                + get(values, i).bitwiseAND(2**self.bits - 1),
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )


def to_hex(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return format_string("%016x", value)
