"""Document fingerprints by one-permutation MinHash, as DataFrame expressions.

Each run of five words is hashed once.  The top bits of the hash name one of
``BINS`` bins, and a bin keeps its smallest hash.  An empty bin borrows from the
first filled bin on its own fixed probe sequence, which keeps the share of equal
bins an unbiased estimate of the Jaccard similarity.  Only four bits of each bin are
stored, one hexadecimal digit per bin; ``likeness`` corrects for digits that agree by
chance.  A borrowed hash is mixed with the number of the empty bin first, so that two
texts with few shingles do not agree everywhere once a single digit does.

Equal texts have equal fingerprints.  A text of one to four words is one shingle;
a text without words (also NULL) has the empty string as its fingerprint, which
is fully alike to another empty one and not at all to any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.common import let, words_of

BINS = 128
SHINGLE_WORDS = 5
_BIN_BITS = BINS.bit_length() - 1
_DIGITS = "0123456789abcdef"


def _shingles(words: Column, size: int) -> Column:
    def runs(h: Column) -> Column:
        several = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]),
        )
        return F.when(F.size(h) >= size, several).otherwise(F.array(F.xxhash64(h)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _digit(number: Column) -> Column:
    return F.substr(F.lit(_DIGITS), (number.bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))


def _smallest(hashes: Column) -> Column:
    """The smallest hash of every filled bin, in the order of the bins."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin_of(h) != _bin_of(F.get(s, F.greatest(i - 1, F.lit(0)))))))


def _bin_of(h: Column) -> Column:
    return F.shiftright(h, 64 - _BIN_BITS) + BINS // 2


def _bin_digits(smallest: Column) -> Column:
    """One character per bin: the low digit of its smallest hash, or a dot if it is empty."""
    filled = F.aggregate(smallest, F.lit(""), lambda text, h: F.concat(
        F.rpad(text, _bin_of(h).cast("int"), F.lit(".")), _digit(h)))
    return F.rpad(filled, BINS, ".")


def _densified(smallest: Column, digits: Column) -> Column:
    """Let every empty bin borrow from the first filled bin on its probe sequence."""

    def sources(own: Column) -> Column:
        # Odd steps visit every bin once, so a filled bin is always found.
        def probe(i: Column, attempt: Column) -> Column:
            step = F.pmod(F.hash(i), F.lit(BINS // 2)) * 2 + 1
            return F.get(own, F.pmod(i + attempt * step, F.lit(BINS)))

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(BINS - 1)),
            own,
            lambda now, attempt: F.when(F.array_contains(now, -1), F.transform(
                now, lambda c, i: F.when(c == -1, probe(i, attempt)).otherwise(c))).otherwise(now),
        )

    # Per bin the place of its hash in ``smallest``, -1 for an empty one.
    places = F.transform(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.when(
        F.substr(digits, i, F.lit(1)) == ".", F.lit(-1)).otherwise(
        F.length(F.replace(F.substr(digits, F.lit(1), i), F.lit("."), F.lit(""))) - 1))
    filled = let(places, lambda own: F.array_join(F.transform(sources(own), lambda source, i: F.when(
        F.get(own, i) == -1, _digit(F.xxhash64(F.get(smallest, source), i))).otherwise(F.substr(digits, i + 1, F.lit(1)))), ""))
    return F.when(F.contains(digits, F.lit(".")), filled).otherwise(digits)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text: ``BINS`` hexadecimal digits, or an empty string."""
    return let(words_of(text), lambda w: F.when(F.size(w) == 0, F.lit(""))
               .otherwise(let(_smallest(_shingles(w, shingle_words)), lambda s: let(
                   _bin_digits(s), lambda digits: _densified(s, digits)))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1, from their fingerprints."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))))
    chance = 1 / len(_DIGITS)
    estimate = (equal / F.lit(float(BINS)) - chance) / (1 - chance)
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(F.greatest(estimate, F.lit(0.0)))
