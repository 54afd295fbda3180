"""Document fingerprinting with one-permutation MinHash, implemented as native column expressions.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing" (2017); Li and Koenig, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import WORD_PATTERN, let

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``n_bins * n_bits`` bits over shingles of ``n_words`` words.

    Case and whitespace differences are ignored. A text shorter than ``n_words`` words forms a
    single shingle, so all texts without words, including nulls, have the same fingerprint.
    """

    n_bins: int = 128
    n_bits: int = 8
    n_words: int = 5

    def __post_init__(self) -> None:
        if self.n_bits not in (1, 2, 4, 8, 16):
            raise ValueError("n_bits must be 1, 2, 4, 8 or 16")
        if self.n_bins.bit_count() != 1 or self.n_bins * self.n_bits < 64:
            raise ValueError("n_bins must be a power of two, and give 64 bits or more")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text``, packed into an ``array<bigint>``."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        shingles = let(word_hashes, self._shingle_hashes)
        return let(let(self._bin_minima(shingles), self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two fingerprints.

        The estimate corrects for bins with different minima colliding once in ``2 ** n_bits``.
        """
        mismatch_counts = F.zip_with(
            left, right, lambda a, b: self._n_nonzero(a.bitwiseXOR(b))
        )
        n_mismatches = F.aggregate(
            mismatch_counts, F.lit(0), lambda total, count: total + count
        )
        estimate = 1 - n_mismatches / (self.n_bins * (1 - 2.0**-self.n_bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.n_words, F.lit(0))
        )
        offsets = range(self.n_words)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*[F.get(words, start + i) for i in offsets]),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash per bin, or null if empty. A hash's leading bits select its bin.

        The maximum possible value of every bin is added as a sentinel, so a single sort yields all
        bins in order, and a bin that starts with its sentinel is empty.
        """
        value_mask = 2**self._value_bits - 1
        bins = F.sequence(
            F.lit(-self.n_bins // 2).cast("long"), F.lit(self.n_bins // 2 - 1)
        )
        sentinels = F.transform(
            bins, lambda bin_id: F.shiftleft(bin_id, self._value_bits) + value_mask
        )

        def get_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, idx: ~self._bin(value).eqNullSafe(
                    self._bin(F.get(sorted_hashes, idx - 1))
                ),
            )

        minima = let(F.sort_array(F.concat(hashes, sentinels)), get_first_per_bin)
        return F.transform(
            minima,
            lambda value: F.when(value.bitwiseAND(value_mask) != value_mask, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence.

        SQL has no unbounded loop, so after a few direct probes this falls back to ordering all bins
        by a hash seeded with the empty bin's index, which selects donors with the same distribution.
        """

        def find_donor_hash(non_empty: Column, idx: Column) -> Column:
            probe_hashes = [
                F.xxhash64(idx, F.lit(attempt)) for attempt in range(_DIRECT_PROBES)
            ]
            probes = [
                F.get(minima, F.pmod(h, F.lit(self.n_bins)).cast("int"))
                for h in probe_hashes
            ]
            fallbacks = F.transform(
                non_empty,
                lambda value: F.struct(
                    F.xxhash64(idx, self._bin(value)), value.alias("hash")
                ),
            )
            return F.coalesce(*probes, F.array_min(fallbacks)["hash"])

        # Rehash the donor's value so that low-bit collisions stay independent across bins.
        return let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_empty: F.transform(
                minima,
                lambda value, idx: F.coalesce(
                    value, F.xxhash64(idx, find_donor_hash(non_empty, idx))
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.n_bits

        def pack_long(start: Column) -> Column:
            fields = (
                values[start + i].bitwiseAND(2**self.n_bits - 1)
                for i in range(bins_per_long)
            )
            shifted = (
                F.shiftleft(field, i * self.n_bits) for i, field in enumerate(fields)
            )
            return reduce(lambda left, right: left.bitwiseOR(right), shifted)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.n_bins - 1), F.lit(bins_per_long)),
            pack_long,
        )

    def _n_nonzero(self, fields: Column) -> Column:
        if self.n_bits == 1:
            return F.bit_count(fields)
        for power in range(self.n_bits.bit_length() - 1):
            fields = fields.bitwiseOR(F.shiftrightunsigned(fields, 2**power))
        return F.bit_count(
            fields.bitwiseAND(sum(2**bit for bit in range(0, 64, self.n_bits)))
        )

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._value_bits)

    @property
    def _value_bits(self) -> int:
        return 65 - self.n_bins.bit_length()


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without shuffling or deduplicating."""
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0"))
    return F.lower(F.array_join(hex_parts, ""))
