"""Predefined reports that run the corpus operators on the ``documents`` table in a directory.

Each takes ``(spark, data_dir)``, applies one operator to every row and summarizes its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.documents import read_documents, text_or_empty
from lakewarden.llm.exact_dedup import find_exact_duplicates
from lakewarden.llm.language import fit_language_model, identify_language
from lakewarden.llm.mixing import assign_cyclic_weights, plan_mix
from lakewarden.llm.packing import pack_documents, unpack_pieces
from lakewarden.llm.pii import detect_pii
from lakewarden.llm.quality import score_quality
from lakewarden.llm.sharding import write_shards
from lakewarden.llm.simhash import find_near_duplicates
from lakewarden.llm.substring_dedup import remove_repeated_passages
from lakewarden.llm.tokens import resolve_tokenizer_path
from lakewarden.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 64 MiB and list the documents in each shard file."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    prefix = F.regexp_extract("shard", "^s([01]*)", 1)
    return write_shards(read_documents(spark, data_dir), path).select(
        "doc_id", "shard", F.length(prefix).alias("local_depth"), "n_bytes"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the most common PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in COUNTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    sequences = pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path()
    )
    return unpack_pieces(sequences).drop("input_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document what removing repeated passages of 400+ bytes deletes and retains."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals and whether it passes the quality filter."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = (
        f"quality.{name}"
        for name in (*count_fields, "base_failed", "kept", "probability")
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, keep_text=False).select("doc_id", *fields)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    usage = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.withColumnRenamed("id", "doc_id")
