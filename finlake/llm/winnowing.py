"""Document fingerprints by winnowing, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of a gram, and grams of a window: any run of GRAM + WINDOW - 1 tokens
# that two texts share puts at least one hash into both fingerprints.
GRAM = 4
WINDOW = 8
# Tokens are words; of runs longer than 12 characters, such as unspaced text,
# every character is a token, so a passage has the same ones wherever it lies.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,12}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
# The low bits of a selected number hold the place, the others the hash.
_PLACES = (1 << 24) - 1


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected gram hashes of a text with their places, as ``array<long>``.

    Hashes every run of ``gram`` tokens and selects the smallest of every
    ``window`` consecutive ones, the rightmost of equal ones. :func:`hashes` and
    :func:`places` take the numbers apart. A text of fewer tokens is one gram; a
    null, empty or blank text has none.
    """
    tokens = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))

    def grams(t: Column) -> Column:
        last = F.greatest(F.size(t) - gram, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: _numbered(F.xxhash64(*[F.get(t, i + j) for j in range(gram)]), i))

    def selected(g: Column) -> Column:
        last = F.greatest(F.size(g) - window + 1, F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(g, i, window))))

    return _let(tokens, lambda t: F.when(F.size(t) == 0, F.array().cast("array<long>")).otherwise(_let(grams(t), selected)))


def hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint, without places, once each."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 24)))


def places(fingerprint: Column) -> Column:
    """The token at which each selected gram starts, modulo 2**24."""
    return F.transform(fingerprint, lambda x: F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal numbers in order of their place."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Hashes that two lists from :func:`hashes` share, over all of both; 1 for
    two empty ones."""
    shared = F.size(F.array_intersect(one, other))
    every = F.size(one) + F.size(other) - shared
    return F.when(every == 0, 1.0).otherwise(shared / F.when(every != 0, every))


def _numbered(gram_hash: Column, place: Column) -> Column:
    # A later place makes a smaller number, so that equal hashes go right.
    return gram_hash.bitwiseAND(F.lit(~_PLACES)) + F.pmod(F.lit(_PLACES) - place, F.lit(_PLACES + 1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not at each of its uses."""
    return F.element_at(F.transform(F.array(value), body), 1)
