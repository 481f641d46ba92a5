from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from leadlens.operators import pictures
from leadlens.plans import photos
from tests.support import (
    create_df,
    measure_peak_memory,
    read_records,
    collect_sorted_tuples,
)

SCHEMA = "image_id bigint, height int, width int, channels int, pixels binary"


def reference_convolution(image, filters):
    """Compute a convolution as a weighted sum of shifted copies of the image."""
    (height, width, _), (num_filters, kernel_height, kernel_width, _) = (
        image.shape,
        filters.shape,
    )
    padded = np.pad(image, ((kernel_height // 2,), (kernel_width // 2,), (0,)))
    feature_maps = np.zeros((height, width, num_filters))
    for row, column in product(range(kernel_height), range(kernel_width)):
        feature_maps += (
            padded[row : row + height, column : column + width]
            @ filters[:, row, column].T
        )
    return feature_maps


@pytest.mark.parametrize("depth_pool", [1, 2])
def test_feature_maps_match_reference_convolution(spark, tmp_path, depth_pool):
    rng = np.random.default_rng(2)
    image = rng.integers(0, 256, (73, 125, 3), np.uint8)
    filters = rng.normal(size=(4, 7, 5, 3))
    rows = [
        (1, *image.shape, image.tobytes()),
        (2, 70, 120, 4, bytes(70 * 120 * 4)),
        (3, 69, 120, 3, bytes(69 * 120 * 3)),
        (4, 70, 120, 3, None),
        (5, 2**31 - 1, 2**31 - 1, 3, b"cut"),
    ]
    create_df(spark, SCHEMA, rows).write.parquet(f"{tmp_path}/pictures.parquet")
    summary_df = photos.image_feature_maps(
        spark, str(tmp_path), filters, str(tmp_path), depth_pool, write_tensors=True
    )

    crop = image[1:71, 2:122] / 255
    feature_maps = (
        reference_convolution(crop, filters)
        .reshape(70, 120, -1, depth_pool)
        .max(axis=-1)
    )
    expected = [
        (
            1,
            map_index,
            feature_map.min(),
            feature_map.max(),
            np.abs(feature_map).mean(),
            feature_map[0, 0],
        )
        for map_index, feature_map in enumerate(np.moveaxis(feature_maps, -1, 0))
    ]
    np.testing.assert_allclose(collect_sorted_tuples(summary_df), expected)
    for name, tensor in (("crops", crop), ("feature_maps", feature_maps)):
        (written_row,) = spark.read.parquet(f"{tmp_path}/{name}").collect()
        np.testing.assert_allclose(
            np.reshape(written_row["values"], written_row[1:4]), tensor, atol=1e-12
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/unusable_pictures")
    ) == [
        (2, "not 3 channels"),
        (3, "smaller than 70 by 120"),
        (4, "no pixels"),
        (5, "pixels do not match the size"),
    ]


def test_crops_match_reference_on_full_table(spark, data_dir):
    expected = []
    for row in read_records(data_dir, "pictures"):
        height, width, channels = shape = row["height"], row["width"], row["channels"]
        if (
            channels == 3
            and height >= 70
            and width >= 120
            and len(row["pixels"] or b"") == np.prod(shape)
        ):
            image = np.frombuffer(row["pixels"], np.uint8).reshape(shape)
            crop = image[(height - 70) // 2 :, (width - 120) // 2 :][:70, :120] / 255
            expected.append((row["image_id"], crop.min(), crop.max(), crop.mean()))
    assert expected
    np.testing.assert_allclose(
        collect_sorted_tuples(photos.crop_and_rescale_photos(spark, data_dir)),
        sorted(expected),
    )


def test_depth_pooling_requires_filter_count_divisible_by_pool_size(spark):
    with pytest.raises(ValueError, match="groups of 2"):
        pictures.feature_maps(
            create_df(spark, SCHEMA, []),
            "image_id",
            np.ones((3, 1, 1, 1)),
            depth_pool=2,
        )


def test_max_pooling_keeps_partial_windows(spark):
    invalid_rows = [(2, -1, -1, 1, b"x"), (3, 0, 0, 0, b""), (4, 1, 1, 1, None)]
    rows = [(1, 3, 3, 1, bytes([1, 2, 3, 200, 5, 6, 7, 8, 9])), *invalid_rows]
    assert collect_sorted_tuples(
        pictures.max_pool(create_df(spark, SCHEMA, rows), "image_id")
    ) == [(1, 2, 2, 1, bytes([200, 6, 8, 9]))]


def test_max_pooling_matches_reference_on_full_table(spark, data_dir):
    expected = []
    for row in read_records(data_dir, "pictures"):
        height, width, channels = shape = row["height"], row["width"], row["channels"]
        if len(row["pixels"] or b"") == np.prod(shape):
            pixels = np.frombuffer(row["pixels"], np.uint8).reshape(shape)
            padded = np.pad(pixels, ((0, height % 2), (0, width % 2), (0, 0)))
            pooled = padded.reshape(len(padded) // 2, 2, -1, 2, channels).max(
                axis=(1, 3)
            )
            expected.append((row["image_id"], *pooled.shape, pooled.tobytes()))
    assert collect_sorted_tuples(photos.max_pool_pictures(spark, data_dir)) == sorted(
        expected
    )


def test_pixel_reads_are_zero_copy(spark, monkeypatch):
    df = create_df(
        spark,
        SCHEMA,
        [(image_id, 200, 200, 3, bytes(120_000)) for image_id in range(40)],
    )
    batch = pa.concat_batches(df.toArrow().to_batches())
    monkeypatch.setattr(pictures, "map_batches", lambda input_df, func, schema: func)
    pool_batches = pictures.max_pool(df, "image_id", size=20)
    assert measure_peak_memory(lambda: list(pool_batches([batch]))) < batch.nbytes / 4
