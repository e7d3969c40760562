"""Jobs on the pictures of an image dataset: each function takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import datasets as D
from quarry.operators import images as I
from quarry.plans import dataset_jobs
from quarry.session import job_dir
from quarry.sources.tables import Tables


def listed_images(spark: SparkSession, tables_dir: str, stage: str) -> DataFrame:
    """The listed image files of one stage with their pictures; one without content is unreadable."""
    t = Tables(spark, tables_dir)
    files = D.scan_image_files(t.image_files).where(F.col("stage") == stage)
    contents = t.image_contents.select(D.normalise(F.col("path")).alias("filepath"), "content").dropDuplicates(["filepath"])
    pictures = files.join(contents, "filepath", "left").select("filepath", "label", "relpath", "content")
    return I.stored_images(pictures).select(F.xxhash64("filepath").alias("image_id"), "filepath", "label", "relpath", "image")


def blur_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sharp every processed image is, and which are blurry."""
    return I.blur_scores(listed_images(spark, tables_dir, "processed")).select("filepath", "label", "blur", "blurry")


def augment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A varied copy of every training image, the same on every run."""
    train = dataset_jobs.manifest_rows(spark, tables_dir).where(F.col("split") == "train").select("filepath")
    images = listed_images(spark, tables_dir, "processed").join(train, "filepath")
    out = I.augment_images(images, "filepath")
    return out.select("filepath", F.col("augmented.height").alias("height"), F.col("augmented.width").alias("width"),
                      F.md5(F.col("augmented.data")).alias("digest"))


def export_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the images of the manifest by split and label, each with the bytes of its file."""
    manifest = dataset_jobs.manifest_rows(spark, tables_dir)
    images = listed_images(spark, tables_dir, "processed").select("filepath", "image")
    stored = I.export_dataset(manifest, images, job_dir(spark, "export"))
    return stored.select("filepath", "video_name", "split", "label", "height", "width", "channels",
                         F.length("data").alias("bytes"))
