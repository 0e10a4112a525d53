"""Corpus jobs: most take ``(spark, data_dir)`` and read ``documents``, those on chats take the conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitfolio.llm import chat_format, exact_dedup, language, mixing, near_dedup, packing, personal_data, prefix_trie
from pitfolio.llm import quality, repeats, resampling, secret_scan, sharding


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document, and how many look live or widely copied."""
    return secret_scan.secret_report(secret_scan.scan_secrets(_documents(spark, data_dir)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document, among texts equal but for white space."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document with scores."""
    return personal_data.personal_data_report(personal_data.find_personal_data(_documents(spark, data_dir)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 ids."""
    return packing.pack_documents(_documents(spark, data_dir))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards with even row counts."""
    placed = sharding.assign_shards(_documents(spark, data_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of each document."""
    return quality.judge_quality(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_documents(spark, data_dir))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that repeat."""
    kept = repeats.remove_repeats(_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model of the labelled documents outside the held-out quarter."""
    docs = _documents(spark, data_dir)
    model = language.train(docs.filter(~language.held_out()))
    return language.predict(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with the size and savings of its subtree and a hash of those that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(prefix_trie.ends_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )


def training_chats(turns: DataFrame) -> DataFrame:
    """What the training text of each conversation says, read back from the text, and what of it a model learns."""
    texts = chat_format.format_conversations(turns).withColumn("formatted", chat_format.joined(F.col("pieces")))
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat_format.unescape(p["text"]))
    read = texts.select("conv_id", chat_format.parse(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"), "formatted")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the texts of ``benchmark``."""
    return resampling.resample(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
