"""Operators on decoded images with ``height``, ``width``, ``channels`` and uint8 ``pixels`` columns.

Pixels are stored in row-major, channels-last order. Images are processed one at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.functions.matrices import from_matrix
from leadlens.runtime import map_batches

CROP_HEIGHT = 70
CROP_WIDTH = 120
PHOTO_CHANNELS = 3
BRIGHTEST = 255

_SHAPE = ("height", "width", "channels")
_TENSOR = "height int, width int, channels int, values array<double>"
_BATCH_BYTES = 16 << 20


def is_complete() -> Column:
    """Check that an image has positive dimensions and a byte length that matches its shape."""
    # Multiply as doubles, because the product of three integers can overflow even a long.
    expected_bytes = col("height").cast("double") * col("width") * col("channels")
    return (least(*_SHAPE) > 0) & octet_length("pixels").eqNullSafe(expected_bytes)


def crop_rejection_reason(
    height: int = CROP_HEIGHT, width: int = CROP_WIDTH, channels: int = PHOTO_CHANNELS
) -> Column:
    """Return the reason an image cannot be cropped to this shape, or null if it can."""
    return (
        when(col("channels") != channels, f"not {channels} channels")
        .when(
            (col("height") < height) | (col("width") < width),
            f"smaller than {height} by {width}",
        )
        .when(col("pixels").isNull(), "no pixels")
        .when(~is_complete(), "pixels do not match the size")
    )


def center_crop(
    pictures: DataFrame,
    height: int = CROP_HEIGHT,
    width: int = CROP_WIDTH,
    channels: int = PHOTO_CHANNELS,
) -> DataFrame:
    """Center-crop each image, rounding offsets down. Images with a :func:`crop_rejection_reason` are dropped."""
    top = shiftright(col("height") - height, 1)
    left = shiftright(col("width") - width, 1)

    def append_row(acc: Column, row_index: Column) -> Column:
        start = ((top + row_index) * col("width") + left) * channels
        return concat(acc, substring("pixels", start + 1, width * channels))

    cropped_pixels = aggregate(sequence(lit(0), lit(height - 1)), lit(b""), append_row)
    valid_df = pictures.where(
        (col("channels") == channels)
        & crop_rejection_reason(height, width, channels).isNull()
    )
    # Use two projections: in a single one, the aggregate would read the cropped size instead of the original.
    return valid_df.withColumn("pixels", cropped_pixels).withColumns(
        {"height": lit(height), "width": lit(width)}
    )


def rescale(pictures: DataFrame, key: str) -> DataFrame:
    """Convert the pixel bytes of each complete image to ``values`` normalized to [0, 1]."""
    return _map_pictures(
        pictures, key, lambda pixels: _to_tensor_row(pixels / BRIGHTEST), _TENSOR
    )


def feature_maps(
    pictures: DataFrame, key: str, filters: np.ndarray, depth_pool: int = 1
) -> DataFrame:
    """Convolve rescaled images with filters of shape (maps, rows, columns, channels), one output channel per map.

    Filters are not flipped (cross-correlation), and zero padding preserves the image's height and width.
    ``depth_pool`` is the number of adjacent feature maps to max-pool into one.
    """
    convolve = _build_convolution(filters, depth_pool)
    return _map_pictures(
        pictures,
        key,
        lambda pixels: _to_tensor_row(np.moveaxis(convolve(pixels), 0, -1)),
        _TENSOR,
    )


def summarize_feature_maps(
    pictures: DataFrame, key: str, filters: np.ndarray, depth_pool: int = 1
) -> DataFrame:
    """Compute the min, max, mean absolute value and top-left value of each of the :func:`feature_maps`.

    The maps are reduced inside the task, so only their statistics are serialized.
    """
    convolve = _build_convolution(filters, depth_pool)

    def summarize(pixels: np.ndarray) -> list:
        maps = convolve(pixels)
        maps = maps.reshape(len(maps), -1)
        return [
            np.arange(len(maps)),
            maps.min(1),
            maps.max(1),
            np.abs(maps).mean(1),
            maps[:, 0].copy(),
        ]

    schema = (
        "map_no int, min_value double, max_value double, mean_abs double, corner double"
    )
    return _map_pictures(pictures, key, summarize, schema)


def max_pool(pictures: DataFrame, key: str, size: int = 2) -> DataFrame:
    """Max-pool each complete image over ``size`` by ``size`` blocks, including partial blocks at the edges."""

    def pool(pixels: np.ndarray) -> list:
        for axis in (0, 1):
            pixels = np.maximum.reduceat(
                pixels, np.arange(0, pixels.shape[axis], size), axis
            )
        return [*([dim] for dim in pixels.shape), [pixels.tobytes()]]

    return _map_pictures(
        pictures, key, pool, "height int, width int, channels int, pixels binary"
    )


def _build_convolution(
    filters: np.ndarray, depth_pool: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that convolves an image into feature maps of shape (maps, height, width)."""
    num_filters, kernel_height, kernel_width, _ = filters.shape
    if num_filters % depth_pool:
        raise ValueError(f"{num_filters} maps do not form groups of {depth_pool}")
    weights = filters.reshape(num_filters, -1) / BRIGHTEST
    padding = (
        ((kernel_height - 1) // 2, kernel_height // 2),
        ((kernel_width - 1) // 2, kernel_width // 2),
        (0, 0),
    )

    def convolve(pixels: np.ndarray) -> np.ndarray:
        height, width, channels = pixels.shape
        patches = sliding_window_view(
            np.pad(pixels, padding), (kernel_height, kernel_width, channels)
        )
        maps = weights @ patches.reshape(height * width, -1).astype(np.float64).T
        return maps.reshape(-1, depth_pool, height, width).max(axis=1)

    return convolve


def _to_tensor_row(tensor: np.ndarray) -> list:
    return [*([dim] for dim in tensor.shape), from_matrix(tensor.reshape(1, -1))]


def _map_pictures(
    pictures: DataFrame,
    key: str,
    transform: Callable[[np.ndarray], list],
    output_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each complete image. It must return the image's output rows as a list of columns."""
    schema = StructType([pictures.schema[key], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            metadata_columns = (column.to_pylist() for column in batch.columns[:-1])
            for image_id, *shape, pixel_data in zip(
                *metadata_columns, batch.columns[-1]
            ):
                columns = transform(
                    np.frombuffer(pixel_data.as_buffer(), np.uint8).reshape(shape)
                )
                buffer.append(
                    pa.record_batch(
                        [[image_id] * len(columns[0]), *columns], schema=arrow_schema
                    )
                )
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

    return map_batches(
        pictures.where(is_complete()).select(key, *_SHAPE, "pixels"),
        process_batches,
        schema,
    )
