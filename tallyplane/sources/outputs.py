"""Writers for output directories. They overwrite previous results, but never any other data."""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from tallyplane import files


def validate_paths(spark: SparkSession, input_path: str, *output_paths: str) -> None:
    """Fail fast if a path is missing or an output would overwrite other data."""
    if not input_path or not all(output_paths):
        raise ValueError("The job needs both an input path and an output path")
    if not files.glob_exists(spark, input_path):
        raise FileNotFoundError(f"There is no input at {input_path}")
    for output_path in output_paths:
        if files.is_within_directory(spark, output_path, input_path):
            raise ValueError(
                f"The output {output_path} would replace the input {input_path}"
            )
        _check_safe_to_overwrite(spark, output_path)


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(df: DataFrame, template: str, path: str) -> None:
    """Write one line per row, formatting its columns with a printf-style template."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.select(format_string(template, *df.columns)).write.mode("overwrite").text(path)


def save_stage(spark: SparkSession, stage: MLWritable, path: str) -> None:
    """Save an estimator, model or pipeline."""
    _check_safe_to_overwrite(spark, path, ("metadata", "stages"))
    stage.write().session(spark).overwrite().save(path)


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, result_prefixes: tuple[str, ...] = ("part-",)
) -> None:
    for name in files.list_directory(spark, path):
        if not name.startswith(result_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier result"
            )
