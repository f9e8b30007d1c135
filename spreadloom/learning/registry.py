"""Model registry. Each training run adds a numbered version, and readers load the latest committed one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from spreadloom.files import Folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Folder]:
    """Yield an empty folder for the next model version, and commit it only if the ``with`` block succeeds."""
    root = Folder(spark, folder)
    version = (
        root
        / f"v{max((int(name[1:]) for name in root.data_names()), default=0) + 1:06d}"
    )
    yield version
    version.mark("_SAVED")


def get_latest_version(spark: SparkSession, folder: str) -> Folder:
    root = Folder(spark, folder)
    for name in reversed(root.data_names()):
        if "_SAVED" in (root / name).names():
            return root / name
    raise FileNotFoundError(f"no model has been saved in {folder}")


def save_pipeline(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    with new_version(spark, folder) as version:
        model.save(f"{version.path}/pipeline")


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    return PipelineModel.load(f"{get_latest_version(spark, folder).path}/pipeline")
