"""Trigram similarity of short names, computed with array expressions on the executors.

Names are lower-cased and split into runs of letters and digits; each run is padded with two
spaces in front and one behind, and every three-character window is a trigram. Similarity
is the size of the intersection over the size of the union of the two trigram sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams(c: Column) -> Column:
    """The distinct trigrams of a name (empty array for a name without letters or digits)."""
    words = F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{N}]+)"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substr(w, i, F.lit(3))))
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two trigram arrays from ``trigrams``; 0 when both are empty.

    Spark builds the arrays anew wherever they are named, so pairs without a common trigram (most of them)
    need each array only once.
    """
    shared = F.size(F.array_intersect(a, b))
    return F.when(shared > 0, shared / (F.size(a) + F.size(b) - shared)).otherwise(F.lit(0.0))
