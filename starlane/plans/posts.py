"""Forum-post titles: word frequencies and part-of-speech based counts.

Tokens are produced with ``explode(split(...))`` in the scan stage and
counted with a partial/final aggregation; only the top rows are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions import split_words
from starlane.session import read_table

PROPER_NOUN_TAGS = ["NNP", "NNPS"]


def title_words(posts: DataFrame) -> DataFrame:
    """One row per whitespace token of each non-NULL title (case and punctuation kept)."""
    titles = posts.where(F.col("data.title").isNotNull())
    return titles.select(F.explode(split_words(F.col("data.title"))).alias("word"))


def word_count(words: DataFrame, k: int = 10) -> DataFrame:
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k)


def tagged_words(posts: DataFrame, column: str = "title_pos") -> DataFrame:
    """One row per (word, tag) element of the title annotations."""
    return (posts.where(F.col(column).isNotNull())
            .select(F.explode(column).alias("t"))
            .select(F.col("t.word").alias("word"), F.col("t.result").alias("tag")))


def proper_noun_count_of(posts: DataFrame) -> DataFrame:
    words = tagged_words(posts).where(F.col("tag").isin(*PROPER_NOUN_TAGS))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("word"))


def post_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return word_count(title_words(read_table(spark, sf_dir, "forum_posts")))


def proper_noun_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return proper_noun_count_of(read_table(spark, sf_dir, "forum_posts"))


POST_WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(data.title, '[ \t\n\x0B\f\r]+')) AS word
      FROM forum_posts WHERE data.title IS NOT NULL)
GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

PROPER_NOUN_COUNT_SQL = """
SELECT t.word AS word, COUNT(*) AS n
FROM (SELECT unnest(title_pos) AS t FROM forum_posts WHERE title_pos IS NOT NULL)
WHERE t.result IN ('NNP', 'NNPS')
GROUP BY t.word ORDER BY n DESC, word
"""
