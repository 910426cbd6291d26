"""Checksums that let downstream consumers verify that conversation formatting was lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.chat import ChatTemplate

_ROWS_PER_BATCH = 4_096


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate, *, id_column: str = "conv_id"
) -> DataFrame:
    """Parse the output of ``format_conversations`` and summarize each conversation.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped segments that contribute to the loss.
    SHA-256 is sequential, so the parts of a long conversation are hashed incrementally, in order.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parts_df = formatted_df.withColumn(
        "turns", template.read_turns(F.col("text"))
    ).select(
        F.col(id_column).alias("id"),
        "part",
        "valid",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns"),
        F.array_join(
            F.transform(loss_texts, lambda text: template.unescape(text)), ""
        ).alias("loss"),
        F.length("text").alias("formatted_chars"),
    )
    schema = StructType.fromDDL(
        f"id {parts_df.dtypes[0][1]}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, valid boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            {"id": key, **_summarize_conversation(group)}
            for key, group in groupby(rows, itemgetter("id"))
        )
        while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = parts_df.repartition("id").sortWithinPartitions("id", "part")
    return sorted_df.mapInArrow(audit_partition, schema).withColumnRenamed(
        "id", id_column
    )


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        totals["n_turns"] += part["n_turns"]
        totals["loss_chars"] += len(part["loss"])
        totals["formatted_chars"] += part["formatted_chars"]
        totals["valid"] &= part["valid"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
