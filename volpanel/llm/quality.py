"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the document's words and lines, so
the whole filter is a projection without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.llm.tables import let, read_documents, text_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was what will with "
    "als auch auf aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec ce dans de du elle en est et il la le les par pas pour qui que sur un une "
    "al con del el es las lo los no para por se su una y").split()


@dataclass(frozen=True)
class Rule:
    """``part / whole`` must lie in [low, high]; documents under ``from_words`` words are exempt."""
    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


#: Ratios a document must keep, over the counts of ``text_counts``.
RULES = (
    Rule("word length", "word_chars", "n_words", low=2, high=16),
    Rule("symbols per word", "n_symbols", "n_words", high=0.2),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5, from_words=50),
    Rule("stop words", "n_stop_words", "n_words", low=0.03, from_words=100),
)


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' hashes in text order."""
    def covered(ordered: Column) -> Column:
        twice = F.filter(
            F.transform(ordered, lambda x, i: F.when(
                (x["gram"] == F.get(ordered, i - 1)["gram"]) | (x["gram"] == F.get(ordered, i + 1)["gram"]),
                x["at"])),
            lambda at: at.isNotNull())
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(twice), start, lambda seen, at: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")))["n"]

    positions = F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at")))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
        let(F.sort_array(positions), covered))


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The counts that the rules compare, beside the input row in ``row``.

    A null text has no words and no lines.
    """
    body = text_of(text)
    words = F.array_remove(F.split(body, f"[{WHITE_SPACE}]+"), "")
    split = documents.select(F.struct("*").alias("row"), body.alias("body"), words.alias("words"))
    n = F.size("words")
    word = F.col("words")
    grams = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])
    )).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    measured = split.select("row", "body", n.alias("n_words"), grams.alias("grams"), lines.alias("lines"),
                            F.size(stop).alias("n_stop_words"))
    return measured.select(
        "row", F.col("n_words").cast("long"), _without(F.col("body"), WHITE_SPACE).cast("long").alias("word_chars"),
        (F.char_length("body") - _without(F.col("body"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("grams")).cast("long").alias("n_repeat_words"), "n_stop_words")


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a document breaks, as one array expression."""
    checks = []
    for rule in rules:
        value, broken = F.try_divide(F.col(rule.part), F.col(rule.whole)), F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken & (F.col("n_words") >= rule.from_words), F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judged(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` with its counts, ``base_failed``, the broken ``rules`` and ``kept``.

    Documents of fewer than ten words, or with over a fifth of their words in
    repeated five-word windows, fail outright; so does a null or empty text.
    """
    counts = text_counts(documents, text)
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return counts.select("*", base.alias("base_failed"), failed_rules(rules).alias("broken_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def good_documents(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that pass every rule, unchanged."""
    # A filter would be pushed below the projection and repeat all its work; unfolding an array isn't.
    return judged(documents, text, rules).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judged(read_documents(spark, folder)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")
