"""One entry function per corpus operator: ``(spark, data_dir) -> DataFrame``.

Each reads its whole table and returns a digest of the operator's full result. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow.llm import (
    archives, chunk_reuse, embedding_links, exact_dedup, licenses, packing, phrases, pii, repeated_passages, similar_documents, token_files,
    toxicity,
)
from mealflow.llm.tables import folded, read
from mealflow.llm.wordwise import token_count, tokenizer_file
from mealflow.session import run_folder


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and sum up each document."""
    path = run_folder(spark, "token-ids")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_documents(spark, path).select(
        "doc_id", F.col("place").alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.exact_groups(read(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = chunk_reuse.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what the fixed patterns find."""
    docs = read(spark, data_dir, "documents")
    found = pii.find_spans(docs, pii.fit_privacy_model(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str):
        return F.size(F.filter(base, lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))))

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def later_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of sentences of twenty or more words that already stands in an earlier place."""
    return repeated_passages.repeated_passages(read(spark, data_dir, "documents"))


def _held_out(id_col: str):
    """Every fourth document by a checksum of its id is kept out of training."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples behind it."""
    docs = read(spark, data_dir, "documents")
    examples = toxicity.fit_examples(docs, read(spark, data_dir, "labels").where(~_held_out("doc_id")))
    scored = toxicity.score_toxicity(docs, examples)
    return scored.select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and short texts that state a known licence."""
    return licenses.license_matches(read(spark, data_dir, "documents"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, copies of a text kept apart."""
    docs = read(spark, data_dir, "documents")
    length = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_windows(docs, length=length, cluster=F.xxhash64(folded(F.col("text"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embedding_links.linked_embeddings(read(spark, data_dir, "embeddings"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar_documents.similar_groups(read(spark, data_dir, "documents"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return phrases.telling_phrases(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and sum up each record."""
    path = run_folder(spark, "archives")
    archives.write_archives(read(spark, data_dir, "pages"), path)
    return archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
