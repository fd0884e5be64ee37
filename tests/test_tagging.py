"""The title tagger: held-out accuracy against the tags that come with the posts."""

from pyspark.sql import functions as F

from starlane.plans import tagging
from starlane.plans.posts import tagged_words
from tests.conftest import sf


def test_held_out_accuracy(spark):
    posts = spark.read.parquet(f"{sf('sf0.1')}/forum_posts.parquet")
    held_out = F.xxhash64("post_id") % 5 == 0
    lexicon, shapes = tagging.train_tagger(tagged_words(posts.where(~held_out)))
    test = posts.where(held_out & F.col("title_pos").isNotNull()).select(
        "post_id", F.col("data.title").alias("title"), F.col("title_pos").alias("gold")).distinct()
    got = tagging.tag_titles(test, ["post_id", "title"], "title", lexicon, shapes)
    pairs = test.join(got, ["post_id", "title"]).select(
        F.explode(F.arrays_zip("gold", "title_pos")).alias("z"))
    pairs = pairs.where(F.col("z.gold.word") == F.col("z.title_pos.word"))
    scored = pairs.agg(F.avg((F.col("z.gold.result") == F.col("z.title_pos.result")).cast("double"))
                       .alias("acc"), F.count(F.lit(1)).alias("n")).first()
    assert scored.n > 1000
    assert scored.acc > 0.9


def test_every_row_kept_and_tokens_in_order(spark):
    posts = spark.read.parquet(f"{sf('sf0.01')}/forum_posts.parquet")
    out = tagging.title_pos_tagging(spark, sf("sf0.01")).cache()
    assert out.count() == posts.count()
    # Made-up title: punctuation is split off and order is kept.
    lexicon, shapes = tagging.train_tagger(tagged_words(posts))
    one = spark.createDataFrame([(1, "Harbor lights, 42 ships!")], "k long, t string")
    row = tagging.tag_titles(one, ["k", "t"], "t", lexicon, shapes).first()
    assert [x.word for x in row.title_pos] == ["Harbor", "lights", ",", "42", "ships", "!"]
    assert row.title_pos[3].result == "CD"
