"""Corpus table readers and tokenizer settings for the built-in jobs."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"

END_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 2048
TOXIC_FROM = 0.7


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def held_out() -> Column:
    """Return a predicate for the third of documents whose labels are used only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


@dataclass(frozen=True)
class Corpus:
    """A directory of tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        return self._read("labels").filter(~held_out())

    @property
    def pages(self) -> DataFrame:
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
