"""Word frequencies over book text: long lower-cased tokens, counts, top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import MIN_TOKEN_CHARS_EXCLUSIVE, long_lowercase_tokens as _tokens, tokens_only
from quarry.operators.heavy_hitters import approx_top_items
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.operators.sizing import materialize
from quarry.sources.tables import table
from quarry.sources.text import read_text_lines

TOP_WORDS = 5
# Relative standard deviation of the distinct-count sketch (about 2% at 4 sigma).
DISTINCT_RSD = 0.005
# Heavy-hitter error bound as a share of all tokens.
HEAVY_HITTER_EPS = 0.001


def book_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "book_lines").select("file_name", "line_no", "line")


def count_words(lines: DataFrame, min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE) -> DataFrame:
    """``word, n`` over all lines (partial counts are combined in every task)."""
    return tokens_only(lines, min_chars_exclusive=min_chars_exclusive).groupBy(
        F.col("token").alias("word")
    ).agg(F.count("*").alias("n"))


def top_words(lines: DataFrame, k: int = TOP_WORDS,
              min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE) -> DataFrame:
    """The ``k`` commonest words; ties go to the greater word."""
    ranked = top_k(count_words(lines, min_chars_exclusive), [F.col("n").desc(), F.col("word").desc()], k)
    return ranked.select("rank", "word", "n")


# ------------------------------------------------------------------ queries

def long_lowercase_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every kept token with its file, line and 1-based position."""
    return _tokens(book_lines(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every long lower-cased word."""
    return count_words(book_lines(spark, root))


def textbook_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The five commonest long words across all books."""
    return top_words(book_lines(spark, root))


def _counts_per_book(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(book_lines(spark, root), keep=("file_name",)).groupBy(
        "file_name", F.col("token").alias("word")
    ).agg(F.count("*").alias("n"))


def distinctive_words_per_book(spark: SparkSession, root: str) -> DataFrame:
    """The five words of each book that are frequent there and found in few other books."""
    counts = materialize(_counts_per_book(spark, root), "words-per-book")
    books = counts.agg(F.countDistinct("file_name")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("d"))
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(books)) / F.col("d")))
    order = [F.round("score", 9).desc(), F.col("n").desc(), F.col("word").desc()]
    return top_k_per_group(scored, ["file_name"], order, TOP_WORDS).select("file_name", "rank", "word", "n", "score")


def top_words_per_book(spark: SparkSession, root: str) -> DataFrame:
    """The five commonest long words of each book file."""
    ranked = top_k_per_group(_counts_per_book(spark, root), ["file_name"], [F.col("n").desc(), F.col("word").desc()], TOP_WORDS)
    return ranked.select("file_name", "rank", "word", "n")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of the number of distinct long words."""
    return tokens_only(book_lines(spark, root)).agg(
        F.approx_count_distinct("token", DISTINCT_RSD).cast("double").alias("distinct_words")
    )


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Five frequent long words with counts estimated in bounded memory."""
    best = approx_top_items(tokens_only(book_lines(spark, root)), "token", TOP_WORDS, HEAVY_HITTER_EPS)
    return best.select("rank", F.col("item").alias("word"), "n_estimate")


# --------------------------------------------------------------------- job

def run_top_words(spark: SparkSession, folder: str, output: str, k: int = TOP_WORDS,
                  min_chars_exclusive: int = MIN_TOKEN_CHARS_EXCLUSIVE) -> None:
    """Read a folder of text files line by line and write the top-word table."""
    lines = read_text_lines(spark, folder, with_line_numbers=False)
    top_words(lines, k, min_chars_exclusive).write.mode("overwrite").parquet(output)


# ---------------------------------------------------------- SQL of each result

TOKENS_SQL = """
pieces AS (
  SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \r\n]')) AS piece,
         generate_subscripts(regexp_split_to_array(line, '[ \r\n]'), 1) AS position
  FROM book_lines
), tokens AS (
  SELECT file_name, line_no, CAST(position AS INTEGER) AS position, lower(piece) AS token
  FROM pieces WHERE length(piece) > 5
), counts AS (
  SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
)"""

LONG_LOWERCASE_TOKENS_SQL = f"WITH {TOKENS_SQL} SELECT * FROM tokens"
WORD_COUNTS_SQL = f"WITH {TOKENS_SQL} SELECT * FROM counts"
TEXTBOOK_TOP_WORDS_SQL = f"""WITH {TOKENS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word DESC LIMIT 5"""
TOP_WORDS_PER_BOOK_SQL = f"""WITH {TOKENS_SQL}, per_book AS (
  SELECT file_name, token AS word, count(*) AS n FROM tokens GROUP BY file_name, token
)
SELECT * FROM (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word DESC) AS INTEGER) AS rank,
         word, n FROM per_book
) WHERE rank <= 5"""
DISTINCTIVE_WORDS_PER_BOOK_SQL = f"""WITH {TOKENS_SQL}, per_book AS (
  SELECT file_name, token AS word, count(*) AS n FROM tokens GROUP BY file_name, token
), scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT file_name) FROM per_book) / count(*) OVER (PARTITION BY word)) AS score
  FROM per_book
)
SELECT * FROM (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, n DESC, word DESC)
                         AS INTEGER) AS rank, word, n, score FROM scored
) WHERE rank <= 5"""
