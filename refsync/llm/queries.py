"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, folder)`` and returns one row per row of its table (per
conversation for chats), with digests that make results easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refsync.llm import blocks, chat, codes, licenses, minhash, mixing, passages, quality, secrets, structure, tokens, vectors, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a source stands for an owner, its languages for repositories."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"), F.col("doc_id"), F.col("text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("key").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_text(F.col("base")), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"), "n_live", "n_copied",
    )


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base limits and the weakly supervised verdict on every document."""
    return quality.score_documents(_table(spark, folder, "documents"))


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations, read back: turns and learned text as counts and digests."""
    f = chat.format_conversations(turns)
    read = f.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    spec = tokens.read_tokenizer()
    ids = tokens.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), spec)
    return tokens.decode_ids(ids, spec).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads as revisits."""
    records = warc.plan_records(_table(spark, folder, "pages"), "page_id", "url", "html")
    read = warc.whole_payloads(warc.read_archives(warc.write_archives(records)))
    return read.select(
        F.col("key").cast("long").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "uri",
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on sets of three-word shingles."""
    docs = _table(spark, folder, "documents")
    found = minhash.near_duplicates(docs, F.col("doc_id"), F.col("text"), minhash.Similarity(words=3, percent=85))
    return found.withColumnRenamed("key", "doc_id")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every embedding, whatever its label."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has, as counts and digests."""
    cut = passages.cut_repeated_passages(_table(spark, folder, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the word sequences that occur again anywhere, as counts and digests."""
    cut = blocks.cut_repeated_windows(_table(spark, folder, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", size.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codes, with its error and that of all embeddings of its label."""
    made, books = codes.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    by_label = made.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(str(x) for x in books.ravel().tolist())), 256)
    return made.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of all ``conversations`` and their cheapest repair, its text as a digest."""
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return structure.repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(told, 256).alias("repaired_sha256"))
