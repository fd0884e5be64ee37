"""Part-of-speech tags for post titles from a tagger learned on already tagged titles.

Training is two aggregations over the tagged corpus: the most frequent tag
of each word (the lexicon) and the most frequent tag of each word shape
(capitalised, numeric, lower case, punctuation, ...) as the fallback for
unseen words.  Tagging tokenises each title in the scan stage, joins the
tokens to the lexicon (one row per distinct word, left to adaptive
execution) and gathers each title's tags back in token order; a group is one
title, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.relational import skew_join
from starlane.plans.posts import tagged_words
from starlane.session import read_table, run_dir

# Words, numbers (with inner apostrophes or hyphens) and single punctuation marks.
TOKEN_PATTERN = r"(?U)[\w]+(?:['’-][\w]+)*|[^\w\s]"


def word_shape(word: Column) -> Column:
    """Coarse shape class of a token, the fallback key for words outside the lexicon."""
    return (F.when(word.rlike(r"^[0-9][0-9.,]*$"), F.lit("number"))
            .when(word.rlike(r"(?U)^[^\w\s]+$"), F.lit("punct"))
            .when(word.rlike(r"(?U)^\p{Lu}.*s$"), F.lit("cap_s"))
            .when(word.rlike(r"(?U)^\p{Lu}"), F.lit("cap"))
            .when(word.rlike(r"(?U)ing$"), F.lit("ing"))
            .when(word.rlike(r"(?U)ed$"), F.lit("ed"))
            .when(word.rlike(r"(?U)ly$"), F.lit("ly"))
            .when(word.rlike(r"(?U)s$"), F.lit("s"))
            .otherwise(F.lit("lower")))


def _most_frequent(pairs: DataFrame, key: str) -> DataFrame:
    counts = pairs.groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent tag; equal counts go to the smaller tag name.
    best = F.min_by(F.col("tag"), F.struct(-F.col("n"), F.col("tag")))
    return counts.groupBy(key).agg(best.alias(f"{key}_tag"))


def train_tagger(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lexicon, shapes) from ``word, tag`` rows."""
    pairs = tagged.where(F.col("word").isNotNull() & F.col("tag").isNotNull())
    lexicon = _most_frequent(pairs, "word")
    shapes = _most_frequent(pairs.withColumn("shape", word_shape(F.col("word"))), "shape")
    return lexicon, shapes


def tag_titles(titles: DataFrame, keys: list[str], text: str, lexicon: DataFrame,
               shapes: DataFrame) -> DataFrame:
    """``keys..., title_pos``: each title's tokens with their tags, in token order.

    ``keys`` must identify a title (rows equal on ``keys`` have equal text).
    """
    tokens = F.regexp_extract_all(F.col(text), F.lit(TOKEN_PATTERN), 0)
    words = (titles.where(F.col(text).isNotNull())
             .select(*keys, F.posexplode(tokens).alias("pos", "word"))
             .withColumn("shape", word_shape(F.col("word"))))
    # Common words are hot keys; skew_join splits them over several tasks.
    tagged = (skew_join(words, lexicon, ["word"], ["word"], "left")
              .join(F.broadcast(shapes), "shape", "left")  # one row per shape class
              .withColumn("result", F.coalesce("word_tag", "shape_tag", F.lit("NN"))))
    grouped = tagged.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "result", "word"))).alias("_t"))
    return grouped.select(*keys, F.transform("_t", lambda t: F.struct(
        t["result"].alias("result"), t["word"].alias("word"))).alias("title_pos"))


def title_pos_tagging_of(posts: DataFrame) -> DataFrame:
    """Tag every post title with a tagger trained on the posts' existing tags.

    Each distinct (post, title) is tagged once; repeated crawls of a post get
    the same tags.  NULL titles get NULL tags.
    """
    lexicon, shapes = train_tagger(tagged_words(posts))
    # Stored, so that the join's sides are plain scans and common words can be split at run time.
    path = run_dir(posts.sparkSession, "lexicon")
    lexicon.write.parquet(path)
    lexicon = posts.sparkSession.read.schema(lexicon.schema).parquet(path)
    titles = posts.select("post_id", F.col("data.title").alias("title"))
    tags = tag_titles(titles.distinct(), ["post_id", "title"], "title", lexicon, shapes)
    return titles.join(tags, ["post_id", "title"], "left")


def title_pos_tagging(spark: SparkSession, sf_dir: str) -> DataFrame:
    return title_pos_tagging_of(read_table(spark, sf_dir, "forum_posts"))
