"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import bpe, byte_bpe, decontaminate, html_text, line_dedup, lm_score, near_duplicates, pii, quality, secrets, sharding
from donorlens.sources.tables import shared_dir

SHARDS = 40


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also stand in a benchmark, and the items that they come from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_hits(docs, read(spark, folder, "benchmark")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document by class of similar lines, and which of them other documents have too."""
    return line_dedup.repeated_lines(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document by known shape, and strings that look random."""
    found = secrets.secrets(read(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s.kind != "random")
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind, *_ in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.size("spans").cast("bigint").alias("n_spans"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; shards have near equal bytes."""
    placed = sharding.sharded(read(spark, folder, "documents"), SHARDS, shared_dir(spark, "shards"))
    return placed.select(F.col("key").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its first document."""
    return near_duplicates.duplicate_groups(read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    return bpe.encoding_digests(read(spark, folder, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document under a model of nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learns"))
    found = lm_score.scored(docs, "learns")
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document by pattern, and what the trained field adds."""
    docs = read(spark, folder, "documents")
    found = pii.personal_data(docs, pii.train(pii.labelled(docs)))
    known = F.filter("spans", lambda s: s.known)
    return found.select("doc_id", *(_count(known, kind).alias(f"n_{kind}") for kind in pii.KINDS), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.size("spans").cast("bigint").alias("n_spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    table = quality.judged(quality.materialize(quality.measured(docs, keep_text=False), "quality"))
    return table.select("doc_id", "measures.*", "base_failed", "kept")


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts and digests of each document's token ids and of the bytes that they decode to."""
    coded = byte_bpe.decoded(byte_bpe.encoded(read(spark, folder, "documents").select("doc_id", "text")))
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
