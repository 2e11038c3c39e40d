"""Compact document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once. The hash's high bits choose a bin, and each bin keeps its lowest hash
(Li, Owen and Zhang, 2012). An empty bin borrows from the first filled one in its own random order
of the bins, which is optimal densification (Shrivastava, 2017). Only a few low bits of each bin
are stored, and comparisons correct for those that agree by chance (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.columns import WorkingTable
from coursehouse.llm.expressions import WHITESPACE, let

NUM_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A kind of fingerprint. Only fingerprints of the same kind can be compared.

    A fingerprint takes ``bins * bits / 8`` bytes, and a likeness has a standard error of
    about ``0.5 / sqrt(bins)`` at most.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, and bits at most 32."
            )
        if self.shingle_words < 1 or self.bins * self.bits < 64:
            raise ValueError(
                "A shingle needs a word, and a fingerprint at least 64 bits."
            )

    def fingerprint(self, text: str) -> Column:
        """The fingerprint of the SQL expression ``text``, as an array of 64-bit numbers.

        Words are separated by ASCII white space and lower-cased. A text with fewer words than
        a shingle is one shingle, so null, empty and blank texts have the same fingerprint.
        """
        size, lanes = self.shingle_words, 64 // self.bits
        words = ", ".join(f"get(words, at + {step})" for step in range(size))
        shingle = f"shiftrightunsigned(xxhash64({words}), 1)"
        starts = f"sequence(0, greatest(size(words) - {size}, 0))"

        def bin_of(hashed: str) -> str:
            return f"int(shiftright({hashed}, {64 - self.bins.bit_length()}))"

        def after(array: str) -> str:
            """How many bins ``hashed`` lies beyond its predecessor in the array."""
            return (
                f"{bin_of('hashed')} - coalesce({bin_of(f'get({array}, at - 1)')}, -1)"
            )

        gap = f"array_repeat(bigint(NULL), {after('lowest')} - 1)"
        probed = ", ".join(
            f"get(binned, int(xxhash64(bin, {attempt}) & {self.bins - 1}))"
            for attempt in range(NUM_PROBES)
        )
        # Further probes would meet the bins in a random order; ranking the filled ones is quicker.
        ranked = f"struct(xxhash64(bin, {NUM_PROBES}, {bin_of('hashed')}) AS rank, hashed AS value)"
        first_met = f"array_min(transform(lowest, hashed -> {ranked})).value"
        value = f"coalesce(get(binned, bin), {probed}, {first_met})"
        # Hashing with the bin keeps the low bits of bins that share a donor independent.
        low_bits = f"xxhash64({value}, bin) & {(1 << self.bits) - 1}L"
        packed = (
            f"aggregate(slice(marks, first, {lanes}), 0L, "
            f"(number, mark) -> shiftleft(number, {self.bits}) | mark)"
        )
        sql = let(
            f"transform(sequence(1, {self.bins}, {lanes}), first -> {packed})",
            words=f"regexp_extract_all(lower(coalesce({text}, '')), r'[^{WHITESPACE}]+', 0)",
            hashes=f"sort_array(transform({starts}, at -> {shingle}))",
            lowest=f"filter(hashes, (hashed, at) -> {after('hashes')} > 0)",
            binned=f"flatten(transform(lowest, (hashed, at) -> concat({gap}, array(hashed))))",
            marks=f"transform(sequence(0, {self.bins - 1}), bin -> {low_bits})",
        )
        return F.expr(sql)

    def likeness(self, left: str, right: str) -> Column:
        """The Jaccard similarity that two fingerprints estimate, from 0 to 1; null if either is."""
        any_bit = " | ".join(
            f"shiftrightunsigned(a ^ b, {bit})" for bit in range(self.bits)
        )
        lane_ends = int("1".rjust(self.bits, "0") * (64 // self.bits), 2)
        mask = int.from_bytes(lane_ends.to_bytes(8, "big"), "big", signed=True)
        differing = (
            f"zip_with({left}, {right}, (a, b) -> bit_count(({any_bit}) & {mask}L))"
        )
        agreement = f"1 - aggregate({differing}, 0, (total, count) -> total + count) / {self.bins}"
        chance = f"{2.0**-self.bits}D"
        corrected = (
            f"IF(agreement < {chance}, 0D, (agreement - {chance}) / (1 - {chance}))"
        )
        return F.expr(let(corrected, agreement=agreement))


DEFAULT_MINHASH = MinHash()


def add_fingerprints(docs: DataFrame, kind: MinHash = DEFAULT_MINHASH) -> DataFrame:
    """Add the ``fingerprint`` of each whole ``text``, without a shuffle.

    Every row comes back, whatever its id, and equal texts have equal fingerprints. Null counts
    as the empty text. Other columns pass through unless replaced.
    """
    bench = WorkingTable(docs, text="string")
    marked = bench.rows.withColumn("fingerprint", kind.fingerprint("text"))
    return bench.finish(marked, ["fingerprint"])


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = f"transform({fingerprint}, number -> lpad(hex(number), 16, '0'))"
    return F.expr(f"lower(array_join({digits}, ''))")
