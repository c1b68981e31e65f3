"""Outputs that replace earlier ones without deleting anything.

A versioned output is a folder of ``v=<n>`` sub-folders. Each write goes to a new version next
to the current one and never touches earlier versions; readers take the highest version that
is complete. A Parquet or CSV write is complete when Spark's committer has written
``_SUCCESS`` (only after every task committed); a saved ML model is marked complete by a
``_complete`` folder written after the model. A failed or running write never disturbs
readers, and nothing is ever removed, so a job can be pointed at any folder safely.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from credence.session import list_dirs, path_exists

_PREFIX = "v="
SUCCESS = "_SUCCESS"
MODEL_DONE = "_complete/_SUCCESS"


def _versions(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version}"


def next_version_path(spark: SparkSession, root: str) -> str:
    """A new, unused version folder under ``root``."""
    versions = _versions(spark, root)
    return version_path(root, (versions[-1] + 1) if versions else 1)


def current_path(spark: SparkSession, root: str, marker: str = SUCCESS) -> str | None:
    """The highest complete version folder, or None when there is none."""
    for version in reversed(_versions(spark, root)):
        path = version_path(root, version)
        if path_exists(spark, f"{path}/{marker}"):
            return path
    return None


def read_current(spark: SparkSession, root: str,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a Parquet output, or None for an empty one."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new Parquet version and return it read back."""
    spark = df.sparkSession
    path = next_version_path(spark, root)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_model_version(model: PipelineModel, root: str) -> str:
    """Save a fitted pipeline as a new version of ``root`` and mark it complete."""
    spark = SparkSession.getActiveSession()
    path = next_version_path(spark, root)
    model.write().save(path)
    spark.createDataFrame([], "done boolean").write.mode("errorifexists").parquet(
        f"{path}/_complete")
    return path


def load_model_version(spark: SparkSession, root: str) -> PipelineModel | None:
    """The current complete model under ``root``, or None when none was saved."""
    path = current_path(spark, root, MODEL_DONE)
    return None if path is None else PipelineModel.load(path)
