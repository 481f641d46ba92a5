"""Image cropping, convolution and pooling jobs for the pictures table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_max, array_min, array_size, lit

from leadlens.operators import pictures
from leadlens.runtime import new_run_folder, repartition_if_small
from leadlens.sources.tables import read_table, write_table


def crop_and_rescale_photos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each image's center crop rescaled to [0, 1], and return its min, max and mean pixel values.

    Images that cannot be cropped are written to ``quarantine`` with a rejection reason.
    """
    output_dir = output_dir or new_run_folder(spark)
    rescaled = pictures.rescale(
        _load_cropped_photos(spark, data_dir, output_dir), "image_id"
    )
    write_table(rescaled, f"{output_dir}/crops")
    pixel_sum = aggregate("values", lit(0.0), lambda acc, x: acc + x)
    # Recomputing the crops is cheaper than reading back the rescaled values, which are eight times larger.
    return rescaled.select(
        "image_id",
        array_min("values").alias("min_value"),
        array_max("values").alias("max_value"),
        (pixel_sum / array_size("values")).alias("mean_value"),
    )


def image_feature_maps(
    spark: SparkSession,
    data_dir: str,
    filters: np.ndarray,
    output_dir: str | None = None,
    depth_pool: int = 1,
    write_tensors: bool = False,
) -> DataFrame:
    """Crop and rescale the images, apply the supplied convolution filters, and summarize each feature map.

    ``depth_pool`` is the number of adjacent feature maps to max-pool together. ``write_tensors`` also writes the
    rescaled crops and the full feature maps, which are far larger than the input. Images that cannot be cropped are
    written to ``quarantine`` with a rejection reason.
    """
    output_dir = output_dir or new_run_folder(spark)
    crops = _load_cropped_photos(spark, data_dir, output_dir)
    if write_tensors:
        write_table(pictures.rescale(crops, "image_id"), f"{output_dir}/crops")
        write_table(
            pictures.feature_maps(crops, "image_id", filters, depth_pool),
            f"{output_dir}/feature_maps",
        )
    return pictures.summarize_feature_maps(crops, "image_id", filters, depth_pool)


def max_pool_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 2x2 max pooling to each complete image, halving its height and width."""
    return pictures.max_pool(
        repartition_if_small(read_table(spark, data_dir, "pictures"), "image_id"),
        "image_id",
    )


def _load_cropped_photos(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    images = read_table(spark, data_dir, "pictures")
    rejected = images.select(
        "image_id", pictures.crop_rejection_reason().alias("reason")
    ).dropna()
    write_table(rejected, f"{output_dir}/quarantine/unusable_pictures")
    return pictures.center_crop(repartition_if_small(images, "image_id"))
