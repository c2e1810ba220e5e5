"""Forecasting and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import channel_types, forecast, image_categories, topics, views
from shelfwatch.queries.defaults import (
    MESSAGE_CUTOFF,
    PHOTO_CUTOFF,
    TODAY,
    raw_messages,
    read_staged_messages,
)
from shelfwatch.sources.dataset import read_photos, read_table


def forecast_posting_volume(spark: SparkSession, dataset: str) -> DataFrame:
    """Forecast each channel's daily post count for the next week."""
    return forecast.forecast_posting_volume(read_staged_messages(spark, dataset), TODAY)


def predict_views(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict views for recent messages with a model trained on older ones."""
    return views.predict_views(raw_messages(spark, dataset), MESSAGE_CUTOFF)


def classify_channels_from_text(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each channel's business type from its recent message text."""
    return channel_types.classify_channels(
        read_staged_messages(spark, dataset), MESSAGE_CUTOFF
    )


def categorize_images_from_pixels(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify recent photos with a model trained on the pixels of older, scored photos."""
    photos_df = read_photos(spark, dataset)
    detector_outputs_df = read_table(spark, dataset, "detector_outputs")
    return image_categories.categorize_from_pixels(
        photos_df, detector_outputs_df, PHOTO_CUTOFF
    )


def health_topic_trends(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit a topic model to the message text and count weekly posts per topic."""
    return topics.topic_trends(read_staged_messages(spark, dataset))
