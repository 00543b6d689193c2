"""Image kernels over row-major flattened images, vectorised per Arrow batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabularis.functions.batches import map_matrix


def conv2d_same(images: np.ndarray, height: int, width: int, kernel: np.ndarray) -> np.ndarray:
    """Stride-1 cross-correlation (no kernel flip) with zero padding; output has
    the input's size.  ``images`` is ``(n, height*width)``; ``kernel`` is ``(kh, kw)``
    with odd sides."""
    kernel = np.asarray(kernel, dtype=np.float64)
    kh, kw = kernel.shape
    if kh % 2 == 0 or kw % 2 == 0:
        raise ValueError("kernel sides must be odd for same-size output")
    ph, pw = kh // 2, kw // 2
    img = images.reshape(-1, height, width)
    padded = np.pad(img, ((0, 0), (ph, ph), (pw, pw)))
    out = np.zeros_like(img, dtype=np.float64)
    for i in range(kh):
        for j in range(kw):
            if kernel[i, j] != 0.0:
                out += kernel[i, j] * padded[:, i : i + height, j : j + width]
    return out.reshape(images.shape[0], height * width)


def max_pool_2x2(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """2x2 maximum with stride 2; a block hanging over the edge takes the maximum
    of its cells inside the image (padding never wins)."""
    img = images.reshape(-1, height, width)
    oh, ow = (height + 1) // 2, (width + 1) // 2
    padded = np.full((img.shape[0], oh * 2, ow * 2), -np.inf)
    padded[:, :height, :width] = img
    pooled = padded.reshape(img.shape[0], oh, 2, ow, 2).max(axis=(2, 4))
    return pooled.reshape(images.shape[0], oh * ow)


def conv2d_columns(
    df: DataFrame, keep: Sequence[str], pixels: Sequence[str] | str, height: int, width: int, kernel, out: str = "conv"
) -> DataFrame:
    """Add ``out``: the convolved image as ``array<double>``."""
    k = np.asarray(kernel, dtype=np.float64)
    return map_matrix(
        df, keep, pixels, lambda x: {out: conv2d_same(x, height, width, k)},
        [T.StructField(out, T.ArrayType(T.DoubleType()))],
    )


def max_pool_columns(
    df: DataFrame, keep: Sequence[str], pixels: Sequence[str] | str, height: int, width: int, out: str = "pooled"
) -> DataFrame:
    """Add ``out``: the 2x2-pooled image as ``array<double>``."""
    return map_matrix(
        df, keep, pixels, lambda x: {out: max_pool_2x2(x, height, width)},
        [T.StructField(out, T.ArrayType(T.DoubleType()))],
    )
