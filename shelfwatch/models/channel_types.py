"""Infer a channel's business type from its posts when its name doesn't indicate one."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import vocabulary
from shelfwatch.functions.dates import utc_literal
from shelfwatch.functions.numbers import total
from shelfwatch.functions.text import extract_distinct_words
from shelfwatch.session import checkpoint_table

CHANNEL_TYPE_LABELS = tuple(vocabulary.CHANNEL_TYPES)

# Laplace smoothing, so that no single word can give a channel type zero probability.
SMOOTHING = 1.0


def _explode_words(messages: DataFrame) -> DataFrame:
    terms = extract_distinct_words(F.col("message_text"), min_letters=3)
    return messages.select(
        "channel_name", "channel_type", F.explode(terms).alias("word")
    )


def fit_word_weights(staged: DataFrame) -> DataFrame:
    """Fit naive Bayes log-likelihoods per ``word``, with one column per type that has texts."""
    labelled = staged.filter(F.col("channel_type").isin(*CHANNEL_TYPE_LABELS))
    word_counts = checkpoint_table(
        _explode_words(labelled)
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("channel_type") == label).alias(label)
                for label in CHANNEL_TYPE_LABELS
            )
        )
    )
    vocab_size, *label_totals = word_counts.agg(
        F.count("*"), *map(total, CHANNEL_TYPE_LABELS)
    ).first()
    log_likelihoods = {
        label: F.log(
            (F.col(label) + SMOOTHING) / (label_total + SMOOTHING * vocab_size)
        )
        for label, label_total in zip(CHANNEL_TYPE_LABELS, label_totals)
        if label_total
    }
    # Cast to decimal so that sums don't depend on row order.
    return word_counts.select(
        "word",
        *(
            value.cast("decimal(12, 8)").alias(label)
            for label, value in log_likelihoods.items()
        )
    )


def classify_channels(staged: DataFrame, cutoff: date) -> DataFrame:
    """Predict each channel's type from its messages dated on or after ``cutoff``.

    The model is trained on earlier messages from channels whose name indicates their type. Channel
    names, ``@mentions`` and links are not used as features, and the weights stay in a DataFrame
    regardless of vocabulary size. A channel with no known words defaults to the first type.
    """
    messages = staged.filter(F.col("message_text") != "")
    is_new = F.col("message_date") >= utc_literal(cutoff)
    weights = fit_word_weights(messages.filter(~is_new))
    scores = [
        F.struct(
            F.sum(F.col("count") * F.col(label)).alias("score"),
            F.lit(label).alias("trade"),
        )
        for label in weights.columns[1:]
    ]
    best_label = (
        F.array_max(F.array(*scores))["trade"]
        if scores
        else F.lit(CHANNEL_TYPE_LABELS[0])
    )
    new_messages = messages.filter(is_new)
    predictions = (
        _explode_words(new_messages)
        .groupBy("channel_name", "word")
        .count()
        .join(weights, "word")
        .groupBy("channel_name")
        .agg(best_label.alias("predicted_type"))
    )
    channels = new_messages.groupBy("channel_name", "channel_type").agg(
        F.count("*").alias("messages")
    )
    return channels.join(predictions, "channel_name", "left").fillna(
        {"predicted_type": CHANNEL_TYPE_LABELS[0]}
    )
