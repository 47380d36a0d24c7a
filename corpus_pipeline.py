"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus folder. All stages but
the last only filter rows, without modifying them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.llm import packing, quality, simhash, toxicity
from airtally.llm.corpus import (
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_TOKENS,
    TOXIC_FROM,
    Corpus,
    tokenizer_path,
)
from airtally.llm.tokenizer import TokenizerFile
from airtally.session import build_session
from airtally.sinks.files import write_table
from airtally.workspace import intermediate_tables, materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus's labelled documents and drop documents scored as toxic."""
    corpus = Corpus(spark, sf_dir)
    model = toxicity.train(corpus.documents, corpus.training_labels)
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and those outside their language's perplexity range."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence id and offset."""
    tokenizer = TokenizerFile.read(tokenizer_path(BYTE_TOKENIZER))
    return packing.pack_documents(docs, tokenizer, END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    with intermediate_tables(spark) as materialize_intermediate:
        for _, stage in filter_stages:
            docs = materialize_intermediate(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--output", required=True, help="folder for the sequences")
    args = parser.parse_args(argv)
    write_table(
        packing.assemble_sequences(run(build_session(), args.corpus)), args.output
    )


if __name__ == "__main__":
    main()
