"""Tests for ML model accuracy on held-out data and for data leakage."""

import math
from collections import Counter
from itertools import product
from statistics import fmean

from pyspark.sql import functions as F

from shelfwatch.models import channel_types, topics, views
from shelfwatch.models.image_categories import categorize_from_pixels
from shelfwatch.operators.staging import stage_messages
from shelfwatch.queries import learning
from shelfwatch.queries.defaults import MESSAGE_CUTOFF, PHOTO_CUTOFF
from shelfwatch.sources.dataset import read_table
from shelfwatch.sources.photos import Photos
from tests.building import (
    NOW,
    parse_timestamp,
    found,
    make_dataframe,
    make_message,
    make_image,
    png,
)
from tests.comparing import assert_rows


def test_view_predictions_beat_mean_baseline_without_target_leakage(spark, datasets):
    raw_df = read_table(spark, str(datasets / "sf0.01"), "raw_messages")
    rows = views.predict_views(raw_df, MESSAGE_CUTOFF).collect()
    valid_df = raw_df.filter("views >= 0 AND channel_name <> ''")
    is_holdout = F.expr(f"date(message_date) >= '{MESSAGE_CUTOFF}'")
    assert len(rows) == valid_df.filter(is_holdout).count() >= 500
    train_mean = valid_df.filter(~is_holdout).agg(F.avg(F.log1p("views"))).first()[0]
    mse = fmean((math.log1p(row.views) - row.predicted_log_views) ** 2 for row in rows)
    assert mse <= 0.8**2 * fmean(
        (math.log1p(row.views) - train_mean) ** 2 for row in rows
    )

    masked_counters = {
        name: F.when(is_holdout, 1).otherwise(F.col(name))
        for name in ("views", "forwards")
    }
    masked_predictions_df = views.predict_views(
        valid_df.withColumns(masked_counters).repartition(5), MESSAGE_CUTOFF
    )
    expected = [(row.message_id, row.predicted_log_views) for row in rows]
    assert_rows(
        masked_predictions_df.select("message_id", "predicted_log_views"), expected
    )


def test_predicts_views_for_unseen_channel_from_one_training_row(spark):
    messages = [
        make_message(1, message_date=parse_timestamp("2026-01-01")),
        make_message(2, None, channel_name="new"),
    ]
    (row,) = views.predict_views(
        make_dataframe(spark, "raw_messages", messages), MESSAGE_CUTOFF
    ).collect()
    assert math.isclose(row.predicted_log_views, math.log1p(10), abs_tol=1e-5)


def test_predictions_for_skewed_channel_are_balanced_across_partitions(
    spark, as_on_a_cluster
):
    channels = ["busy" if i % 2 else f"shop{i}" for i in range(4000)]
    messages = [
        make_message(message_id, channel_name=name)
        for message_id, name in enumerate(channels, 1)
    ]
    messages.append(
        make_message(
            9999, channel_name="busy", message_date=parse_timestamp("2026-01-01")
        )
    )
    predictions_df = views.predict_views(
        make_dataframe(spark, "raw_messages", messages), MESSAGE_CUTOFF
    )
    rows = predictions_df.withColumn("task", F.spark_partition_id()).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert (
        len(rows) == 4000
        and len(partition_sizes) == 8
        and max(partition_sizes.values()) < 0.2 * 4000
    )


def test_text_classifier_predicts_most_channel_types(spark, datasets):
    rows = learning.classify_channels_from_text(
        spark, str(datasets / "sf0.01")
    ).collect()
    assert {row.predicted_type for row in rows} == set(
        channel_types.CHANNEL_TYPE_LABELS
    )
    eval_rows = [
        row for row in rows if row.channel_type != "Other" and row.messages >= 10
    ]
    assert len(eval_rows) >= 20
    assert fmean(row.predicted_type == row.channel_type for row in eval_rows) >= 0.7


def test_text_classifier_ignores_channel_names_handles_and_urls(spark):
    train_time = parse_timestamp("2026-01-01")
    messages = [
        make_message(
            1, "tablets @pills", channel_name="pharma", message_date=train_time
        ),
        make_message(2, "lipstick", channel_name="cosmetic", message_date=train_time),
        make_message(
            3,
            "lipstick @pills @tablets https://shop.example/tablets",
            channel_name="pharma",
        ),
    ]
    staged_df = stage_messages(make_dataframe(spark, "raw_messages", messages))
    expected = [("pharma", "Pharmaceutical", 1, "Cosmetics")]
    assert_rows(channel_types.classify_channels(staged_df, MESSAGE_CUTOFF), expected)


def test_image_classifier_beats_majority_class_baseline(spark, datasets):
    rows = learning.categorize_images_from_pixels(
        spark, str(datasets / "sf0.01")
    ).collect()
    labelled = [row for row in rows if row.label]
    assert len(labelled) >= 100
    baseline_accuracy = max(Counter(row.label for row in labelled).values()) / len(
        labelled
    )
    assert (
        fmean(row.predicted_category == row.label for row in labelled)
        >= baseline_accuracy + 0.15
    )


def test_image_classifier_predicts_from_pixels_without_label_leakage(spark):
    red = png(make_image((255, 0, 0)))
    blue = png(make_image((0, 0, 255)))
    train_time = parse_timestamp("2026-01-01")
    images = [
        ("1.png", train_time, red, "person"),
        ("2.png", train_time, blue, "box"),
        ("3.png", NOW, red, "box"),
        ("4.png", NOW, red[:5], "box"),
    ]
    rows = [
        {
            "image_path": path,
            "modified_at": modified_at,
            "content": content,
            "detections": [found(class_name)],
        }
        for path, modified_at, content, class_name in images
    ]
    photos = Photos.in_table(make_dataframe(spark, "image_files", rows))
    result_df = categorize_from_pixels(
        photos, make_dataframe(spark, "detector_outputs", rows), PHOTO_CUTOFF
    )
    assert_rows(result_df.drop("label"), [("3.png", "lifestyle"), ("4.png", "other")])


def test_topics_match_seeded_subjects_and_exclude_boilerplate(spark):
    subjects = {"clinic": "knee brace", "chemist": "zinc syrup"}
    boilerplate = ["good morning", "ring @someone today", "best price"]
    posts = [
        (channel, f"{text}, {line}")
        for channel, text in subjects.items()
        for line in boilerplate
    ]
    shared_posts = list(
        product(subjects, ["drink much water daily", "closed tomorrow"])
    )
    posts = [
        *posts * 20,
        *shared_posts * 5,
        *[("clinic", "knee brace, small")] * 15,
        ("clinic", "😀"),
    ]
    messages = [
        make_message(n, text, channel_name=channel)
        for n, (channel, text) in enumerate(posts)
    ]
    messages += [
        make_message(-1, None),
        make_message(-2, "zinc syrup", message_date=None),
    ]
    trends_df = topics.topic_trends(
        stage_messages(make_dataframe(spark, "raw_messages", messages))
    )
    counts = [
        ("brace knee", 75, 1),
        ("syrup zinc", 60, 1),
        ("daily drink much water", 10, 2),
    ]
    expected = [
        (*row, row[1] / len(posts)) for row in [*counts, (topics.NO_TOPIC, 11, 2)]
    ]
    assert_rows(trends_df.select("top_terms", "posts", "channels", "share"), expected)


def test_finds_all_topics_when_topic_count_is_large(spark):
    """The last post contains the rarest word of one topic and three words of another."""
    words = ["".join(letters) for letters in product("abcdefg", repeat=4)][:1500]
    seeded_topics = [words[start : start + 10] for start in range(0, 1500, 10)]
    posts = [
        " ".join(topic[: 10 - (n == 0)]) for topic in seeded_topics for n in range(9)
    ]
    posts.append(" ".join([seeded_topics[0][9], *seeded_topics[1][:3]]))
    messages = [
        make_message(n, text, channel_name=f"c{n % 3}") for n, text in enumerate(posts)
    ]
    trends_df = topics.topic_trends(
        stage_messages(make_dataframe(spark, "raw_messages", messages))
    )
    expected = [
        (" ".join(topic[:5]), 9 + (topic is seeded_topics[1]))
        for topic in seeded_topics
    ]
    assert_rows(trends_df.select("top_terms", "posts"), expected)


def test_heavily_duplicated_ad_does_not_hide_low_frequency_topics(spark, tmp_path):
    words = ["".join(letters) for letters in product("abcdefg", repeat=4)][:1000]
    counts = {" ".join(words[start : start + 4]): 12 for start in range(0, 1000, 4)}
    counts |= {
        "daily drink much water": topics.MIN_MESSAGES,
        "cheap fresh syrup zinc": 9000,
    }
    posts = Counter(counts).elements()
    messages = [
        make_message(n, text, channel_name=f"c{n % 3}") for n, text in enumerate(posts)
    ]
    make_dataframe(spark, "raw_messages", messages).write.parquet(
        str(tmp_path / "raw_messages.parquet")
    )
    trends_df = learning.health_topic_trends(spark, str(tmp_path))
    assert_rows(trends_df.select("top_terms", "posts"), list(counts.items()))


def test_duplicated_catalogue_does_not_generate_pairwise_word_edges(spark, monkeypatch):
    original_connected_components = topics.connected_components
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(topics, "connected_components", connected_components_spy)
    words = ["".join(letters) for letters in product("abcdefg", repeat=4)][:2000]
    posts = [" ".join(words)] * 6 + [words[-1]] + ["daily drink much water"] * 9
    messages = [
        make_message(n, text, channel_name=f"c{n % 3}") for n, text in enumerate(posts)
    ]
    trends_df = topics.topic_trends(
        stage_messages(make_dataframe(spark, "raw_messages", messages))
    )
    expected = [(" ".join([words[-1], *words[:4]]), 7), ("daily drink much water", 9)]
    assert_rows(trends_df.select("top_terms", "posts"), expected)
    assert edge_counts == [1]


def test_dataset_topics_include_products_and_advice_and_exclude_filler(spark, datasets):
    rows = learning.health_topic_trends(spark, str(datasets / "sf0.1")).collect()
    words = {word for row in rows for word in row.top_terms.split()}
    assert {
        "paracetamol",
        "glucose",
        "sunscreen",
        "rehydration",
        "sleep",
        "water",
    } <= words
    assert words.isdisjoint(
        {"also", "home", "rider", "thank", "lift", "morning", "birr", "stock"}
    )
    assert sum(row.posts for row in rows if row.topic) > 0.8 * sum(
        row.posts for row in rows
    )
