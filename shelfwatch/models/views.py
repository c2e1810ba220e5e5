"""Predict a post's view count as a baseline for evaluating its actual performance."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import vocabulary
from shelfwatch.functions.dates import to_calendar_date, utc_literal
from shelfwatch.operators.joins import join_salted
from shelfwatch.operators.staging import filter_dated, stage_messages
from shelfwatch.session import checkpoint, checkpoint_table

# Pseudo-count that shrinks a channel's mean toward the global mean, stabilizing small channels.
PRIOR_POSTS = 1


def _post_features() -> Column:
    text = F.lower("message_text")
    posted_at = F.col("message_date")
    keywords = [
        word for words in vocabulary.CONTENT_CATEGORIES.values() for word in words
    ]
    keywords += [product.lower() for product in vocabulary.PRODUCTS]
    hour_angle = F.hour(posted_at) * (2 * math.pi / 24)
    features = [
        F.col("has_media"),
        F.log1p("message_length"),
        F.weekday(to_calendar_date(posted_at)) >= 5,
        F.sin(hour_angle),
        F.cos(hour_angle),
        *(text.contains(word) for word in keywords),
    ]
    return F.array(*(feature.cast("float") for feature in features))


def predict_views(raw: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``ln(1 + views)`` for messages dated on or after ``cutoff``, training on earlier ones.

    Fits a ridge regression on the channel's typical reach and on media, posting time and text
    features. Unseen channels get the average reach. Messages with null or negative views are
    excluded. Sums are exact and weights are rounded, so the result doesn't depend on partitioning.
    """
    messages = checkpoint_table(
        filter_dated(stage_messages(raw.filter(F.col("views") >= 0))).select(
            "message_id",
            "channel_name",
            "views",
            (F.col("message_date") >= utc_literal(cutoff)).alias("is_new"),
            F.lower(F.btrim("channel_name", F.lit("@\t "))).alias("account"),
            _post_features().alias("features"),
        )
    )
    log_views = F.log1p("views").cast("decimal(12, 9)")
    account_stats = checkpoint_table(
        messages.filter("NOT is_new")
        .groupBy("account")
        .agg(F.sum(log_views).alias("view_sum"), F.count("*").alias("posts"))
    )
    global_mean = float(
        account_stats.agg(F.sum("view_sum") / F.sum("posts")).first()[0] or 0
    )
    reach = (F.col("view_sum") - global_mean * F.col("posts")) / (
        F.col("posts") + PRIOR_POSTS
    )
    features_df = join_salted(
        messages, account_stats, ["account"], by="message_id"
    ).withColumn(
        "features",
        F.array_append("features", F.coalesce(reach, F.lit(0)).cast("float")),
    )

    prediction = F.lit(global_mean)
    if global_mean > 0:
        train_df = features_df.filter("NOT is_new").select(
            array_to_vector("features").alias("features"), log_views.alias("label")
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(
            checkpoint(train_df)
        )
        weights = F.lit([round(float(weight), 6) for weight in model.coefficients])
        terms = F.zip_with(
            "features", weights, lambda feature, weight: feature * weight
        )
        raw_prediction = F.aggregate(
            terms, F.lit(round(model.intercept, 6)), lambda acc, x: acc + x
        )
        prediction = F.greatest(raw_prediction, F.lit(0.0))
    return features_df.filter("is_new").select(
        "message_id", "channel_name", "views", prediction.alias("predicted_log_views")
    )
