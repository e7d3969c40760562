"""Pixel kernels and jobs on made-up arrays: each kernel against a loop written from its rule."""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quarry.plans import dataset_jobs
from quarry.plans import image_jobs as J

# The detectors and models below run in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reflect101(i: int, n: int) -> int:
    if i < 0:
        return -i
    if i >= n:
        return 2 * n - 2 - i
    return i


def _image_df(spark, arrays):
    rows = [
        (i, lbl, {"height": a.shape[0], "width": a.shape[1], "nChannels": a.shape[2], "data": a.tobytes()} if a is not None
         else {"height": -1, "width": -1, "nChannels": 3, "data": b""})
        for i, (lbl, a) in enumerate(arrays)
    ]
    schema = "image_id long, label int, image struct<height:int,width:int,nChannels:int,data:binary>"
    return spark.createDataFrame(rows, schema)


def square_detector():
    """Made-up detector for the tests: one box around all pixels brighter than 200, if any."""

    def detect(bgr):
        ys, xs = np.nonzero(bgr[..., 1] > 200)
        if len(xs) == 0:
            return []
        boxes = []
        for part in np.split(np.sort(np.unique(xs)), np.nonzero(np.diff(np.sort(np.unique(xs))) > 1)[0] + 1):
            sel = np.isin(xs, part)
            x0, y0 = int(xs[sel].min()), int(ys[sel].min())
            boxes.append((x0, y0, int(xs[sel].max()) - x0 + 1, int(ys[sel].max()) - y0 + 1, 0.9))
        return boxes

    return detect


def _picture(faces: int, textured: bool = True) -> np.ndarray:
    rng = np.random.default_rng(faces)
    img = (rng.integers(20, 120, (40, 40, 3)) if textured else np.full((40, 40, 3), 60)).astype(np.uint8)
    for k in range(faces):
        img[10:22, 4 + 16 * k:14 + 16 * k] = rng.integers(205, 256, (12, 10, 3)) if textured else 250
    return img


def test_image_jobs_cover_their_rows(spark, sf001):
    blur = J.blur_scores(spark, sf001)
    assert blur.count() > 0 and blur.where(F.col("blurry") != (F.col("blur") < 10)).count() == 0
    digests = [{r.filepath: r.digest for r in J.augment_images(spark, sf001).collect()} for _ in range(2)]
    assert digests[0] == digests[1] and any(digests[0].values())
    assert J.export_dataset(spark, sf001).count() == dataset_jobs.manifest_rows(spark, sf001).count()


def _filtered(pixels: np.ndarray, kinds: np.ndarray) -> bytes:
    """The rows of a PNG file, each stored by the filter of its kind."""
    height, width, step = pixels.shape
    edged = np.zeros((height + 1, width + 1, step), int)
    edged[1:, 1:] = pixels
    left, up, corner = edged[1:, :-1], edged[:-1, 1:], edged[:-1, :-1]
    apart = [abs(left + up - corner - v) for v in (left, up, corner)]
    nearest = np.choose(np.argmin(apart, 0), [left, up, corner])
    guesses = [0 * pixels, left, up, (left + up) // 2, nearest]
    return b"".join(bytes([k]) + ((pixels[y] - guesses[k][y]) % 256).astype(np.uint8).tobytes() for y, k in enumerate(kinds))


class _Rows:
    """Stands in for a DataFrame and gives the function that its tasks would run."""

    def __init__(self, schema):
        self.schema = schema

    def select(self, *_):
        return self

    def mapInPandas(self, run, _):
        return run


def _parts(run, rows: pd.DataFrame) -> list[int]:
    return [len(part) for part in run(iter([rows]))]
