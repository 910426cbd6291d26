"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Null, empty and duplicate rows are handled as
documented in ``lakewarden.llm``, and every stage accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.llm.documents import read_documents
from lakewarden.llm.exact_dedup import drop_exact_duplicates
from lakewarden.llm.mixing import assign_cyclic_weights, plan_mix
from lakewarden.llm.packing import pack_documents, unpack_pieces
from lakewarden.llm.quality import drop_low_quality
from lakewarden.llm.queries import SOURCE_WEIGHTS
from lakewarden.llm.simhash import drop_near_duplicates
from lakewarden.llm.tokens import resolve_tokenizer_path
from lakewarden.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones."""
    return drop_low_quality(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all sampled documents into sequences and return each piece with its ids and position."""
    return unpack_pieces(pack_documents(docs, resolve_tokenizer_path()))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
