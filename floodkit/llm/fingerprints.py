"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, and the
smallest few hashes wherever they lie, so that short texts have a sketch too. Its
size follows the document's, so the share of one document found in another can be
estimated even when their lengths differ a thousandfold, and the sketch of a
collection can be merged from its documents' sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodkit.llm.common import let, words

SHINGLE = 5
FRACTION = 0.25
SMALLEST = 16


def _limit(fraction: float) -> Column:
    return F.lit(-(2**63) + int(fraction * 2**64))


def _kept(hashes: Column, fraction: float) -> Column:
    """Of sorted distinct hashes those below the threshold, and the first few in any case."""
    return F.filter(hashes, lambda x, i: (x < _limit(fraction)) | (i < SMALLEST))


def sketch(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """Sorted distinct hashes (``array<bigint>``) of the shingles that fall in the kept fraction.

    The ``SMALLEST`` lowest hashes are always kept, so a text of no more shingles is held
    in full. Words are separated by white space and lower-cased. A text of fewer than
    ``shingle`` words is one shingle; only null and blank texts have an empty sketch.
    """

    def kept(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - shingle, F.lit(0)))
        # Past the end of a short text get() is null, which the hash skips.
        all_hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)]))
        return _kept(F.sort_array(F.array_distinct(all_hashes)), fraction)

    word_hashes = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    return let(word_hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(kept(h)))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two texts taken together."""
    return _kept(F.sort_array(F.array_union(a, b)), fraction)


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the first text's shingles found in the second, 0 to 1.

    Only hashes in the range that the second sketch covers are compared: all of it for a
    short text, else up to the threshold or its last hash. Where the first sketch has none
    there, as can happen for a short text beside a long one, the first sketch holds its text
    in full and none of the second's hashes, so the estimate is 0. Two empty sketches count as alike (1); an empty one and a filled one do not (0).
    """
    last = F.when(F.size(b) >= SMALLEST, F.greatest(F.get(b, F.size(b) - 1), _limit(fraction) - 1)).otherwise(F.lit(2**63 - 1))
    compared = let(last, lambda top: F.size(F.filter(a, lambda x: x <= top)))
    shared = F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), compared), F.lit(0.0))
    return F.when(F.size(a) > 0, shared).when(F.size(b) > 0, F.lit(0.0)).otherwise(F.lit(1.0)).cast("double")


def as_text(hashes: Column) -> Column:
    """A sketch as a string: its hashes as 16 hexadecimal digits each, in order."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
