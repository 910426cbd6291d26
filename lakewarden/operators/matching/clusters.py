"""Cluster ids by the transitive closure of their matches.

Ids with the same name all match each other, so they are collapsed into one graph node, a *unit*,
identified by one of those ids. The row count is therefore linear, not quadratic, in the number of
records that share a name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.operators.graph import connected_components
from lakewarden.operators.joins import suffix_columns
from lakewarden.operators.matching.pairs import find_candidate_name_pairs
from lakewarden.operators.matching.scoring import MatchPolicy
from lakewarden.sources.scratch import materialize

_NAME_KEY_COLUMNS = ["block", "name"]


def merge_clusters(
    records: DataFrame, policy: MatchPolicy, verdicts: DataFrame | None = None
) -> DataFrame:
    """Map every non-null id to the minimum id in its cluster, as ``(id, golden_id)``.

    Ids are linked by auto-merge pairs. ``verdicts`` holds the latest steward verdicts, which must
    refer to known ids. Each overrides the score of its own pair: a match adds the edge, even
    across blocks, and a non-match removes it.
    """
    members = materialize(records.dropna().filter(F.col("name") != "").distinct())
    name_pairs = find_candidate_name_pairs(members, policy, policy.auto_merge)
    if verdicts is None:
        member_units, edges = _link_names(members, name_pairs)
    else:
        vetoes = verdicts.filter(~F.col("is_match")).select("id_a", "id_b")
        member_units, edges = _link_names_with_vetoes(members, name_pairs, vetoes)

    id_nodes = materialize(
        records.select("id")
        .dropna()
        .unionByName(member_units.select("id", "unit"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.coalesce(F.min("unit"), F.col("id")).alias("node"))
    )
    edges = edges.union(member_units.join(id_nodes, "id").select("unit", "node"))
    if verdicts is not None:
        confirmed = verdicts.filter("is_match").join(
            suffix_columns(id_nodes, "a"), "id_a"
        )
        edges = edges.union(
            confirmed.join(suffix_columns(id_nodes, "b"), "id_b").select(
                "node_a", "node_b"
            )
        )

    labelled = materialize(
        id_nodes.join(
            connected_components(edges.toDF("a", "b")), "node", "left"
        ).select("id", F.coalesce("component", "node").alias("label"))
    )
    golden_ids = materialize(
        labelled.groupBy("label").agg(F.min("id").alias("golden_id"))
    )
    return materialize(labelled.join(golden_ids, "label").select("id", "golden_id"))


def _build_unit_pairs(name_pairs: DataFrame, units: DataFrame) -> DataFrame:
    return name_pairs.join(
        suffix_columns(units, "a", "block"), ["block", "name_a"]
    ).join(suffix_columns(units, "b", "block"), ["block", "name_b"])


def _link_names(
    members: DataFrame, name_pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their ``unit``, and the edges between units."""
    units = materialize(
        members.groupBy(_NAME_KEY_COLUMNS).agg(F.min("id").alias("unit"))
    )
    return members.join(units, _NAME_KEY_COLUMNS), _build_unit_pairs(
        name_pairs, units
    ).select("unit_a", "unit_b")


def _link_names_with_vetoes(
    members: DataFrame, name_pairs: DataFrame, vetoes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like ``_link_names``, but treat ``vetoes`` as cannot-link pairs and omit their edges.

    For each name, the id with the fewest vetoes within that name is the pivot of the unit. Ids
    vetoed against the pivot become singleton units. Two units are linked unless every pair of ids
    between them is vetoed.
    """
    vetoes = vetoes.union(vetoes.select("id_b", "id_a"))
    same_name_vetoes = materialize(
        vetoes.join(members.withColumnRenamed("id", "id_a"), "id_a")
        .join(members.withColumnRenamed("id", "id_b"), ["id_b", *_NAME_KEY_COLUMNS])
        .select(
            *_NAME_KEY_COLUMNS, F.col("id_a").alias("id"), F.col("id_b").alias("pivot")
        )
    )
    id_veto_counts = same_name_vetoes.groupBy(*_NAME_KEY_COLUMNS, "id").count()
    pivots = materialize(
        members.join(id_veto_counts, [*_NAME_KEY_COLUMNS, "id"], "left")
        .groupBy(_NAME_KEY_COLUMNS)
        .agg(F.min_by("id", F.struct("count", "id")).alias("pivot"))
    )
    member_units = materialize(
        members.join(pivots, _NAME_KEY_COLUMNS)
        .join(
            same_name_vetoes.withColumn("apart", F.col("id")),
            [*_NAME_KEY_COLUMNS, "id", "pivot"],
            "left",
        )
        .select(*_NAME_KEY_COLUMNS, "id", F.coalesce("apart", "pivot").alias("unit"))
    )

    unit_pair_keys = ["block", "name_a", "unit_a", "name_b", "unit_b"]
    unit_veto_counts = (
        vetoes.join(suffix_columns(member_units, "a", "block"), "id_a")
        .join(suffix_columns(member_units, "b", "block"), ["id_b", "block"])
        .groupBy(unit_pair_keys)
        .agg(F.count("*").alias("vetoed"))
    )
    edges = (
        _build_unit_pairs(
            name_pairs, member_units.groupBy(*_NAME_KEY_COLUMNS, "unit").count()
        )
        .join(unit_veto_counts, unit_pair_keys, "left")
        .filter(F.coalesce("vetoed", F.lit(0)) < F.col("count_a") * F.col("count_b"))
    )
    return member_units, edges.select("unit_a", "unit_b")


def describe_clusters(mapping: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``member_count`` and ``conflict_pairs`` for each ``golden_id``.

    A conflict is a non-match verdict between two ids in the same cluster.
    """
    conflicts = (
        verdicts.filter(~F.col("is_match"))
        .join(suffix_columns(mapping, "a", "golden_id"), "id_a")
        .join(suffix_columns(mapping, "b", "golden_id"), ["id_b", "golden_id"])
    )
    return (
        mapping.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("golden_id")
        .agg(
            F.count("id").alias("member_count"), F.count("id_a").alias("conflict_pairs")
        )
    )
