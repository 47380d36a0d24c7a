"""Queries that run each corpus operator with production settings on a full ``Corpus`` table.

Large outputs are returned as checksums. Files are written to a new directory under
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import byte_bpe, neighbours, toxicity, warc
from airtally.llm.corpus import (
    BYTE_RANKS,
    BYTE_TOKENIZER,
    END_ID,
    SEQUENCE_TOKENS,
    TOKEN_LIMIT,
    TOXIC_FROM,
    WORD_TOKENIZER,
    Corpus,
    held_out,
    tokenizer_path,
)
from airtally.llm.packing import pack_documents
from airtally.llm.quality import evaluate_quality
from airtally.llm.sharding import assign_shards
from airtally.llm.simhash import find_near_duplicates
from airtally.llm.token_counts import TokenCountCache
from airtally.llm.token_shards import read_token_shards, write_token_shards
from airtally.llm.tokenizer import TokenizerFile
from airtally.workspace import new_scratch_folder


def grammar_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as grammar-compressed shards, then read them back and checksum them."""
    output_dir = new_scratch_folder(spark, "token-shards")
    tokenizer = TokenizerFile.read(tokenizer_path(BYTE_TOKENIZER))
    write_token_shards(Corpus(spark, data_dir).documents, output_dir, tokenizer, END_ID)
    tokenized_docs = read_token_shards(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicates(Corpus(spark, data_dir).documents)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    tokenizer = TokenizerFile.read(tokenizer_path(BYTE_TOKENIZER))
    pieces = pack_documents(
        Corpus(spark, data_dir).documents, tokenizer, END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and return checksums of both results."""
    ranks = byte_bpe.Ranks.read(tokenizer_path(BYTE_RANKS))
    return byte_bpe.round_trip(Corpus(spark, data_dir).documents, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(Corpus(spark, data_dir).documents, shards=8).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, computed once per distinct text."""
    tokenizer = TokenizerFile.read(tokenizer_path(WORD_TOKENIZER))
    cache = TokenCountCache(spark, new_scratch_folder(spark, "token-counts"), tokenizer)
    counts = cache.count(Corpus(spark, data_dir).documents).drop("cached")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, perplexity and quality filter result."""
    return evaluate_quality(Corpus(spark, data_dir).documents).drop("content_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, corpus.training_labels))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize the records."""
    output_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(Corpus(spark, data_dir).pages, output_dir)
    return warc.summarize_records(warc.read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 matches by inner product for every 20th vector."""
    vectors = Corpus(spark, data_dir).embeddings
    index_dir = new_scratch_folder(spark, "forests")
    neighbours.write_index(vectors, index_dir, k=20)
    return neighbours.search(vectors.filter(F.col("vec_id") % 20 == 0), index_dir, k=20)
