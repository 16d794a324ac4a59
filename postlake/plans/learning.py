"""Models trained on the feed with Spark ML, reported by held-out metrics.

Rows are split into training and held-out sets by a hash of the post name, so
the split is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, read_table, use_utc
from postlake.operators import posts
from postlake.operators.similarity import TOKEN_SPLIT

HOLDOUT_PERCENT = 20
SPLIT_SEED = 7


def held_out(name_col: str = "name"):
    """True for the ~20% of posts kept out of training."""
    return F.pmod(F.xxhash64(F.lit(SPLIT_SEED), F.col(name_col)), F.lit(100)) < HOLDOUT_PERCENT


def title_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a post's topic from its title; one row of held-out accuracy against a majority baseline.

    Pipeline: tokens (the title tokenizer of the near-duplicate job) ->
    hashed term frequencies -> multinomial naive Bayes, which trains in one
    aggregation pass over the data.
    """
    use_utc(spark)
    obs = read_table(spark, data_dir, "observations")
    p = posts.distinct_posts(obs.where(F.col("title").isNotNull()), "subreddit", "title")
    p = p.withColumn("test", held_out())
    train, test = p.where(~F.col("test")), p.where(F.col("test"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="subreddit", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14),
        NaiveBayes(smoothing=1.0, modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored) if not test.isEmpty() else None
    majority = train.groupBy("subreddit").count().orderBy(F.col("count").desc(), "subreddit").first()
    base = test.agg(F.avg((F.col("subreddit") == F.lit(majority[0] if majority else None)).cast("double"))).first()[0]
    counts = p.groupBy("test").count().collect()
    n = {r.test: r["count"] for r in counts}
    row = [("naive_bayes_term_counts", n.get(False, 0), n.get(True, 0), p.select("subreddit").distinct().count(), accuracy, base)]
    return spark.createDataFrame(
        row, "model string, train_posts bigint, test_posts bigint, topics bigint, accuracy double, majority_baseline double"
    )


def comment_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a post's comment count at its last observation from its first; held-out errors.

    Features of the first observation: comments, score, upvote ratio, age in
    hours at that poll, self/over-18 flags and topic.  A random forest learns
    the growth in comments (never below zero; trees grow level by level, one
    pass over the data per level) and is compared with the naive forecast
    "comments stay as first seen".
    """
    use_utc(spark)
    obs = read_table(spark, data_dir, "observations")
    polls = read_table(spark, data_dir, "polls")
    cols = ["num_comments", "score", "upvote_ratio", "created_utc", "is_self", "over_18", "subreddit"]
    first = posts.first_observation(obs, polls, cols)
    last = posts.latest_state(obs, polls, ["num_comments"]).select("name", F.col("num_comments").alias("label"))
    age = (F.unix_micros("polled_at") / 1_000_000 - F.col("created_utc")) / 3600.0
    data = first.join(last, "name").select(
        "name",
        F.col("label").cast("double"),
        F.col("num_comments").cast("double").alias("first_comments"),
        F.col("score").cast("double").alias("first_score"),
        F.coalesce("upvote_ratio", F.lit(0.0)).alias("upvote_ratio"),
        age.alias("age_hours"),
        F.col("is_self").cast("double").alias("is_self"),
        F.col("over_18").cast("double").alias("over_18"),
        "subreddit",
    ).na.drop(subset=["label", "first_comments", "first_score", "age_hours"])
    data = cut_lineage(data.withColumn("growth", F.col("label") - F.col("first_comments")).withColumn("test", held_out()))
    train, test = data.where(~F.col("test")), data.where(F.col("test"))
    n_topics = train.select("subreddit").distinct().count()  # a tree needs a bin for every topic, and one for unseen ones
    features = ["first_comments", "first_score", "upvote_ratio", "age_hours", "is_self", "over_18", "topic_ix"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="subreddit", outputCol="topic_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        RandomForestRegressor(
            labelCol="growth", predictionCol="growth_pred", numTrees=40, maxDepth=6, maxBins=max(64, n_topics + 1), seed=SPLIT_SEED
        ),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn(
        "prediction", F.col("first_comments") + F.greatest(F.col("growth_pred"), F.lit(0.0))
    )
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse")
    mae = RegressionEvaluator(labelCol="label", metricName="mae")
    naive = scored.withColumn("prediction", F.col("first_comments"))
    row = [(
        "random_forest_regressor",
        train.count(),
        test.count(),
        rmse.evaluate(scored),
        mae.evaluate(scored),
        rmse.evaluate(naive),
        mae.evaluate(naive),
    )]
    return spark.createDataFrame(
        row, "model string, train_posts bigint, test_posts bigint, rmse double, mae double, naive_rmse double, naive_mae double"
    )
