"""A small scorer learned from a model's replies, which spares later calls.

A text is described by the hashed words that occur in it, and a linear
regression gives its score.  Both are Spark's own: learning adds up sums over all
tasks in one pass and needs no more memory for more posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscore.operators.trials import readable_scores

LOWEST, HIGHEST = -10.0, 10.0
HASHED = 1 << 11


def mean_scores(replies: DataFrame) -> DataFrame:
    """The mean of each post's readable scores within the scale, as ``id, label``."""
    scored = readable_scores(replies).where(F.col("score").between(LOWEST, HIGHEST))
    return scored.groupBy(F.col("post_id").alias("id")).agg(F.avg("score").alias("label"))


def learn_scorer(labelled: DataFrame, strength: float = 10.0) -> PipelineModel:
    """A scorer learned from ``text, label``, which needs a row at least; ``strength`` holds the weights of rare words back."""
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=HASHED, binary=True)
    line = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="score", solver="normal",
                            regParam=strength / max(1, labelled.count()), standardization=False)
    return Pipeline(stages=[words, hashed, line]).fit(labelled)


def with_learned_scores(posts: DataFrame, scorer: PipelineModel) -> DataFrame:
    """``posts`` with ``score``, which depends on the text alone and lies on the scale."""
    scored = scorer.transform(posts).withColumn("score", F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "score")))
    return scored.select(*posts.columns, "score")


def scoring_error(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """How far scores are from labels: ``posts, error`` (root mean square) and ``spread``, the labels' standard deviation."""
    both = scored.join(labels, "id")
    return both.agg(
        F.count(F.lit(1)).alias("posts"),
        F.sqrt(F.avg(F.pow(F.col("score") - F.col("label"), 2))).alias("error"),
        F.stddev_pop("label").alias("spread"),
    )
