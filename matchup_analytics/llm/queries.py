"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page
or piece: identifiers, decisions and checksums rather than whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import read_table
from . import (blocksearch, centroids, exact, licenses, packing, partcodes, pieces, quality,
               setsketch, sharding, tokenfile, urls)

# Address rules: verdict, host, path start.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents"))
    base = quality.passes("length-and-repeats-1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~base).alias("base_failed"),
                         (base & quality.passes()).alias("kept"), "failed")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_labels(read_table(spark, data_dir, "documents"))


def url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return urls.url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, over all documents."""
    groups = exact.exact_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), bpe_file(), end_id=1,
                                    encode_special_tokens=False)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step_group")


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with the corpus mixture; row counts differ by one at most."""
    rows = sharding.interleaved_shards(read_table(spark, data_dir, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 85 % alike or more."""
    return setsketch.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.sample_pieces(read_table(spark, data_dir, "documents"), model)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = scratch_dir(spark, "token-files")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenfile.write_token_files(read_table(spark, data_dir, "documents"), path, bpe_file(),
                                end_id=2, files=files, encode_special_tokens=False)
    return tokenfile.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, and how tight each is."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one, by inner product."""
    return blocksearch.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of the embeddings, and how much each loses."""
    return partcodes.part_codes(read_table(spark, data_dir, "embeddings"))
