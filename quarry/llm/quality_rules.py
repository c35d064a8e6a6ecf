"""Rule-based quality filter: a threshold table compiled into one projection.

The measurements of a text (lengths, symbols, stop words, repeated lines and
repeated word windows) are Spark expressions over the row alone, and every row
of ``RULES`` becomes a comparison in the same projection. No rows move between
tasks and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8  # a power of two
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in for it was on are as this by from or an a "
    "der die das und ist von zu den mit im ein eine nicht auf sich dem des für "
    "le la les de des et un une est que dans pour pas sur qui en du au avec "
    "el los las y una del por con no se su para como lo al es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= metric <= high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", 3, 12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("duplicate_line_ratio", high=0.3),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _size(items: Column) -> Column:
    return F.size(items).cast("long")


def _words_in_windows(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in the text."""

    def repeated(ordered):
        def same(k):
            return F.coalesce(F.get(ordered, k)["h"], F.lit(None))

        hits = F.filter(ordered, lambda x, k: (x["h"].eqNullSafe(same(k - 1))) | (x["h"].eqNullSafe(same(k + 1))))
        starts = F.sort_array(F.transform(hits, lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        bind(ordered, repeated))


def repeated_window_words(words: Column) -> Column:
    """Words lying in ``WINDOW``-word windows found twice or more (first included)."""

    def doubled(width):
        """Hashes of runs of ``2 * width`` words from those of ``width`` words."""

        def of(hashes):
            heads = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width, F.lit(0)))
            return F.transform(heads, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))

        return of

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        hashes, width = bind(hashes, doubled(width)), 2 * width
    return bind(hashes, _words_in_windows)


def text_measures(text: Column) -> Column:
    """A struct with every count that the rules need; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words):
        return F.struct(
            _size(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
            _size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    def of_lines(lines):
        return F.struct(
            _size(lines).alias("n_lines"),
            (_size(lines) - _size(F.array_distinct(lines))).alias("n_dup_lines"),
            _size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•‣]"))).alias("n_bullet_lines"),
            _size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
        )

    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bind(words, of_words).alias("words"),
        bind(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its counts, the rules it failed and the verdict.

    Only ``key`` and ``text`` are read, so further columns of ``docs`` cannot
    clash with the result. Null and empty texts have no words and fail the
    length check; repeated rows each get a row; an empty table gives no rows.
    Ratios of a text without words or lines are 0.
    """
    # A generator keeps the measures from being computed again for each use below.
    m = docs.select(F.col(key), F.explode(F.array(text_measures(F.col(text)))).alias("m")).select(
        key, "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.lines.n_dup_lines",
        "m.words.n_repeat_words", "m.words.n_stop_words", "m.lines.n_lines",
        "m.lines.n_bullet_lines", "m.lines.n_ellipsis_lines")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))

    def failed(rule):
        part, whole = RATIOS[rule.metric]
        value = F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        return F.when(outside, F.lit(rule.metric))

    failures = F.array_compact(F.array(*[failed(r) for r in rules]))
    return m.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(failures) == 0)).alias("kept"),
        failures.alias("failed_rules"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rule verdicts of every document."""
    return quality_verdicts(table(spark, root, "documents"))
