"""Rule-based text quality: a table of thresholds compiled into one projection.

Measures are ratios of words, symbols, stop words and lines.  ``THRESHOLDS`` says
which range each must lie in; the whole table becomes one column expression, so a
document is read once and never shuffled, and no user function runs.

A null text is measured as an empty one; it has no words and is not kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, as a character class of regular expressions.
_SPACE = r"[\x20\x09-\x0D]"

#: Frequent words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish,
#: Czech, Swedish, Turkish, Russian and Ukrainian.
STOP_WORDS = (
    "the of and to in is that it for be with "
    "le la les et un une des du que qui "
    "der die das und ist ein eine den auf für "
    "el los las y en es por con una de "
    "il di che non per sono della "
    "o do da em um uma para não "
    "het een van dat niet op zijn "
    "i w na się z nie jest że to "
    "je se ve že "
    "och att det som en på är "
    "ve bir bu için "
    "и в не на что с по это как "
    "і у що та до"
).split()

#: Measure, least and most value of a text worth keeping.
THRESHOLDS = [
    ("n_words", 50, float("inf")),
    ("mean_word_chars", 2.0, 12.0),
    ("symbols_per_word", 0.0, 0.2),
    ("stop_word_share", 0.02, 0.9),
    ("duplicate_line_share", 0.0, 0.4),
    ("repeated_word_share", 0.0, 0.5),
    ("capital_share", 0.0, 0.5),
]


def _let(value: Column, result) -> Column:
    """``result(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that stand twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def covered(ordered: Column) -> Column:
        hash_at = lambda k: F.get(ordered, k)["hash"]
        again = F.filter(ordered, lambda w, k: (w["hash"] == hash_at(k + 1)) | (w["hash"] == hash_at(k - 1)))
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("at"))
        step = lambda done, at: F.struct((done["words"] + F.least(F.lit(3), at - done["at"])).alias("words"), at.alias("at"))
        return F.aggregate(F.sort_array(again["at"]), start, step, lambda done: done["words"])

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), covered))


def measured(documents: DataFrame) -> DataFrame:
    """(doc_id and the counts that the measures are made of)."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", text.alias("text"), F.array_remove(F.split(text, _SPACE + "+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda kept: F.char_length(F.regexp_replace("text", kept, ""))
    # As a generated row, so that a later filter cannot pull the parts of the measures into
    # itself: Spark would split the text again for every word.
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.array_distinct(lines)).cast("long").alias("n_distinct_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        only(r"[^A-Z]+").cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(rf"(?<![^\x20\x09-\x0D])(?iu:{'|'.join(dict.fromkeys(STOP_WORDS))})(?![^\x20\x09-\x0D,.!|])")).cast("long").alias("n_stop_words"),
    )
    return split.select("doc_id", F.inline(F.array(counts)))


def quality_measures(documents: DataFrame) -> DataFrame:
    """Counts and ratios of every document, one row each."""
    per_word = lambda column: F.col(column) / F.greatest("n_words", F.lit(1))
    return measured(documents).withColumns({
        "n_dup_lines": F.col("n_lines") - F.col("n_distinct_lines"),
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_share": per_word("n_stop_words"),
        "duplicate_line_share": (F.col("n_lines") - F.col("n_distinct_lines")) / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": per_word("n_repeat_words"),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    })


def within(thresholds: list[tuple[str, float, float]]) -> Column:
    """Whether every measure lies in its range, as one expression."""
    return reduce(Column.__and__, (F.col(name).between(least, most) for name, least, most in thresholds))


def apply_quality_rules(documents: DataFrame, thresholds: list[tuple[str, float, float]] | None = None) -> DataFrame:
    """:func:`quality_measures` and ``kept``, the verdict of the table."""
    return quality_measures(documents).withColumn("kept", within(thresholds or THRESHOLDS))
