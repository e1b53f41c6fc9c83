"""Finding texts that are one typing slip apart, without comparing all with all.

Two texts at most one inserted, removed or replaced character apart become equal when
each loses at most one character.  So every text is listed under itself and under each
text that it becomes by losing one character, and only texts listed together are compared.
As many texts share a listing as there are characters to put into one gap, whatever the data's size.
The listings are far larger than the texts, which Spark does not foresee, so both sides are always shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _listed(texts: DataFrame, name: str) -> DataFrame:
    """Each distinct text with the hashes that it is listed under."""
    (column,) = texts.columns
    text = F.col(name)
    length = F.length(text)
    # Position 0 removes nothing.
    without = lambda k: F.concat(text.substr(F.lit(1), k - 1), text.substr(k + 1, length))
    distinct = texts.select(F.col(column).alias(name)).where(text.isNotNull()).distinct()
    listings = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), length), without)))
    return distinct.select(name, listings.alias("listing")).select(name, F.xxhash64("listing").alias("listing"))


def near_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """All distinct pairs of equal texts and of texts one edit apart.

    Both tables have one column of text, whose names the result keeps; they must differ.
    Characters are Unicode code points.  Null is near nothing.
    """
    (a,), (b,) = left.columns, right.columns
    met = _listed(left, a).join(_listed(right, b).hint("merge"), "listing")
    return met.where(F.levenshtein(a, b, 1) >= 0).select(a, b).distinct()
