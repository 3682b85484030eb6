"""Input table readers and tokenizer path resolution for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table: ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents that are labelled high quality and not labelled toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def get_piece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
