"""Predict image categories from pixels for photos the external detector hasn't processed."""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import utc_literal
from shelfwatch.functions.detections import DEFAULT_RULES, ImageRules
from shelfwatch.operators.images import enrich_images
from shelfwatch.session import checkpoint_table
from shelfwatch.sources.photos import Photos, extract_image_features
from shelfwatch.vocabulary import IMAGE_CATEGORIES

BINS_PER_COLOUR = 5
# A colour feature saturates at this share of the image, so object size has little effect.
SATURATION_SHARE = 0.02


def colour_presence(pixels: np.ndarray) -> dict[str, np.ndarray]:
    """Compute a coarse RGB histogram with each bin scaled and clipped to [0, 1]."""
    quantized = pixels.reshape(-1, 3).astype(np.int32) * BINS_PER_COLOUR // 256
    bin_indices = np.ravel_multi_index(quantized.T, (BINS_PER_COLOUR,) * 3)
    histogram = np.bincount(bin_indices, minlength=BINS_PER_COLOUR**3) / len(
        bin_indices
    )
    return {"colours": np.minimum(histogram / SATURATION_SHARE, 1).astype(np.float32)}


def categorize_from_pixels(
    photos: Photos,
    detections: DataFrame,
    cutoff: date,
    rules: ImageRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the category of photos stored on or after ``cutoff``, alongside any known ``label``.

    Trains a logistic regression on the colour features of earlier photos that have detector
    output. Unreadable photos are classified as 'other', as are all photos if there is no training
    data.
    """
    enriched = enrich_images(detections.filter(F.col("detections").isNotNull()), rules)
    labels = enriched.select("image_path", F.col("category").alias("label"))
    is_new = F.col("modified_at") >= utc_literal(cutoff)
    selected_photos = photos.transform(
        lambda files: files.join(labels, "image_path", "left").filter(
            is_new | F.isnotnull("label")
        )
    )
    colours_df = extract_image_features(
        selected_photos, lambda: colour_presence, "colours ARRAY<FLOAT>"
    )
    zeros = F.array_repeat(F.lit(0.0).cast("float"), BINS_PER_COLOUR**3)
    features = array_to_vector(F.coalesce("colours", zeros))
    images = checkpoint_table(colours_df).withColumn("features", features)

    categories = F.lit(list(IMAGE_CATEGORIES))
    target = F.array_position(categories, F.col("label")) - 1
    train_df = images.filter(~is_new & F.col("readable")).select(
        "features", target.alias("target")
    )
    new_images = images.filter(is_new)
    prediction = F.lit("other")
    if not train_df.isEmpty():
        estimator = LogisticRegression(
            labelCol="target", family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
        )
        new_images = estimator.fit(train_df).transform(new_images)
        model_category = categories[F.col("prediction").cast("int")]
        prediction = F.when(F.col("readable"), model_category).otherwise(prediction)
    return new_images.select(
        "image_path", "label", prediction.alias("predicted_category")
    )
