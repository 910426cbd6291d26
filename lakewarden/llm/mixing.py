"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative token count, including the document, divided by the source's target weight.
Ordering by finish time preserves the target proportions throughout the mix, so it can be truncated
at the budget. Both running totals are range-partitioned, so a skewed source spans many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import sum_or_zero
from lakewarden.llm.documents import distinct_rows, row_key, split_words
from lakewarden.operators.ordering import number_rows, with_running_total
from lakewarden.operators.skew import skew_join
from lakewarden.sources.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one row per document occurrence; ``position`` orders them."""

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``id``, ``size``, ``source_size``, ``target`` and ``taken`` per input document."""
        tokens_used_df = self.schedule.groupBy("number").agg(
            F.sum("size").alias("taken")
        )
        return self.sized.join(tokens_used_df, "number", "left").select(
            "id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once per scheduled occurrence."""
        positions_df = self.schedule.select("row_key", "position")
        joined_df = skew_join(positions_df, distinct_rows(self.docs), ["row_key"])
        return joined_df.orderBy("position").select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order, nulls last."""
    sources_df = materialize(
        docs.select(F.col(source_column).alias("source")).distinct()
    )
    ranked_df = number_rows(sources_df, [F.asc_nulls_last("source")], "rank", after=-1)
    weight = F.lit([float(value) for value in weight_cycle])[
        F.col("rank") % len(weight_cycle)
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget_share`` times the corpus size, shuffling only ids and sizes.

    ``weights`` has one ``(source, weight)`` row per source. Null is a valid source, and unlisted
    sources are excluded. ``size`` is a document's token count and defaults to the word count of
    ``text``. A source's target is its share of the budget, capped at ``max_epochs`` times its size,
    with any excess redistributed by weight. Each source ends within one document of its target.

    Documents are never split, and empty ones are skipped. Duplicate rows are queued separately. The
    same rows and ``seed`` produce the same mix regardless of partitioning. An empty input produces
    an empty mix.
    """
    size = F.size(split_words("text")) if size is None else size
    # The struct makes the join key null-safe, and materialized row ids distinguish duplicate rows.
    doc_sizes_df = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.struct(F.col(source_column).alias("source")).alias("queue"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            row_key(docs).alias("row_key"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    sources_df = materialize(
        doc_sizes_df.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.select(F.struct("source").alias("queue"), "weight"), "queue", "left"
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    budget = budget_share * sources_df.agg(sum_or_zero("source_size")).first()[0]
    sized_df = skew_join(
        doc_sizes_df, _with_token_targets(sources_df, budget, max_epochs), ["queue"]
    )
    return MixPlan(docs, sized_df, _build_schedule(sized_df, budget, seed))


def _with_token_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's token ``target`` by water-filling.

    Tokens per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    token_cap = (F.col("source_size") * max_epochs).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= token_cap
        capped_tokens, uncapped_weight = sources_df.agg(
            sum_or_zero(F.when(is_capped, token_cap)),
            sum_or_zero(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * tokens_per_weight, token_cap)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _build_schedule(sized_df: DataFrame, budget: float, seed: int) -> DataFrame:
    epochs = F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")))
    queued_df = (
        sized_df.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "id", "size"))
    )
    sort_columns = ["epoch", "draw", "row_key", "number"]
    cumulative_df = with_running_total(
        queued_df, ["queue"], sort_columns, F.col("size"), "served"
    )
    # Stop each source at its target so it cannot displace another source's large final document.
    finish_times_df = materialize(
        cumulative_df.filter(F.col("served") - F.col("size") < F.col("target")).select(
            "queue",
            "number",
            "row_key",
            "size",
            "epoch",
            (F.col("served") / (F.col("target") / budget)).alias("finish_time"),
        )
    )
    merged_df = with_running_total(
        finish_times_df, [], ["finish_time", "queue"], F.col("size"), "position"
    )
    return materialize(merged_df.filter(F.col("position") <= budget))
