"""One-permutation MinHash document fingerprints, built from column expressions with no shuffle or Python UDF.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang, One
Permutation Hashing, 2012). Empty bins are filled from non-empty ones (Shrivastava, Optimal Densification for Fast and
Accurate Minwise Hashing, 2017), and only a few low bits per bin are stored (Li and König, b-Bit Minwise Hashing, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.functions.arrays import int_array, let, long_array

_WORD_BITS = 64
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints. Fingerprints are comparable only if built with the same settings.

    A text is treated as a set of shingles of `shingle_words` lowercased words; a shorter or empty text forms a single
    shingle. A fingerprint stores `bits` bits for each of `bins` bins, packed into 64-bit integers. With the defaults it
    takes 128 bytes and estimates Jaccard similarity with a standard error of about 0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(f"A bin keeps 1, 2, 4, 8, 16 or 32 bits, not {self.bits}.")
        if self.bins.bit_count() != 1 or self.bins * self.bits < _WORD_BITS:
            raise ValueError(
                f"The number of bins must be a power of two that fills 64 bits, not {self.bins}."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text. Null is treated as an empty string."""
        minima = self._bin_minima(self._shingle_hashes(text))
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate corrects for chance collisions between the stored bits of different minima.
        """
        mismatches_per_word = zip_with(
            left, right, lambda x, y: self._nonzero_bins(x.bitwiseXOR(y))
        )
        n_mismatches = aggregate(
            mismatches_per_word, lit(0), lambda acc, count: acc + count
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(words) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: xxhash64(
                    *(get(words, start + offset) for offset in offsets)
                ),
            )

        return let(
            array_remove(split(lower(coalesce(text, lit(""))), r"\s"), ""),
            hash_shingles,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's maximum possible value is sorted in with the hashes as a sentinel, so every bin has a first element.
        """
        shift = _WORD_BITS + 1 - self.bins.bit_length()
        sentinels = long_array(
            (bin_idx + 1 << shift) - 1
            for bin_idx in range(-self.bins // 2, self.bins // 2)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, idx: Column) -> Column:
                return (idx == 0) | (
                    shiftright(value.bitwiseXOR(get(sorted_hashes, idx - 1)), shift)
                    != 0
                )

            return F.filter(sorted_hashes, is_bin_start)

        return zip_with(
            let(sort_array(concat(hashes, sentinels)), take_first_per_bin),
            sentinels,
            lambda min_hash, sentinel: when(min_hash != sentinel, min_hash),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

        After a few direct probes, non-empty bins are ranked by a hash of both bin indices, so the search terminates
        even if only one bin is filled. Copied values are rehashed; otherwise all copies would collide together.
        """

        def fill_empty_bins(filled_bins: Column) -> Column:
            def fill_bin(min_hash: Column, bin_idx: Column) -> Column:
                probes = [
                    pmod(xxhash64(bin_idx, lit(attempt)), self.bins)
                    for attempt in range(_DIRECT_PROBES)
                ]
                fallbacks = transform(
                    filled_bins,
                    lambda src_idx: array(xxhash64(bin_idx, src_idx), src_idx),
                )
                candidates = [
                    get(minima, probe.cast("int"))
                    for probe in (*probes, array_min(fallbacks)[1])
                ]
                return coalesce(min_hash, xxhash64(bin_idx, coalesce(*candidates)))

            return transform(minima, fill_bin)

        filled_bins = F.filter(
            int_array(range(self.bins)), lambda bin_idx: minima[bin_idx].isNotNull()
        )
        return let(filled_bins.cast("array<bigint>"), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def pack_word(start: Column) -> Column:
            parts = (
                shiftleft(values[start + i].bitwiseAND(mask), i * self.bits)
                for i in range(bins_per_word)
            )
            return reduce(lambda acc, part: acc.bitwiseOR(part), parts)

        return transform(int_array(range(0, self.bins, bins_per_word)), pack_word)

    def _nonzero_bins(self, word: Column) -> Column:
        folded = reduce(
            lambda acc, shift: acc.bitwiseOR(shiftright(word, shift)),
            range(1, self.bits),
            word,
        )
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))
        return bit_count(
            folded.bitwiseAND(int.from_bytes(low_bit_mask.to_bytes(8), signed=True))
        )


def add_fingerprints(
    docs: DataFrame,
    method: Fingerprinter = Fingerprinter(),
    text: str = "text",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Add a `fingerprint` column, replacing any existing column with that name.

    Equal texts get equal fingerprints, as do null, empty and blank texts. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Very long texts are read in full and need about
    150 bytes of memory per word.
    """
    return docs.withColumn(fingerprint, method.fingerprint(col(text)))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
