"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from cornerlot.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
