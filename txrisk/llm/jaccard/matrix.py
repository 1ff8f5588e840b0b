"""Similarity search using a token-group matrix built from groups of similar sets.

Row g of the matrix is the union of the tokens in group g. It gives an upper bound on a query's overlap with every
member at once, so candidates are pairs of groups rather than pairs of sets. The grouping affects only performance,
never the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from txrisk.frames import aggregate
from txrisk.llm.jaccard.components import connected_components
from txrisk.llm.jaccard.groups import Group, spanning_links
from txrisk.llm.jaccard.shingles import Similarity
from txrisk.operators.joins import Lookup, salted_join
from txrisk.session import materialize

# A set counts as ceil(token count / _TOKENS_PER_PLACE) members towards the group size.
_TOKENS_PER_PLACE = 1024


def find_links(
    sets: DataFrame, similarity: Similarity, group_size: int, spanning: bool
) -> DataFrame:
    """Return the similar pairs (`low`, `high`) in `sets`, which has `set_id`, sorted `tokens` and `min_hashes`.

    With `spanning`, return only enough edges to preserve the connected components. A family (cluster of near
    duplicates) already known to be connected is then not compared with itself again, so its cost is linear in its size.
    """
    sets = sets.withColumn("places", ceil(size("tokens") / _TOKENS_PER_PLACE))
    families = (
        _find_large_components(sets, similarity, group_size) if spanning else None
    )
    sets = (
        families.join_to(sets, "set_id")
        if families
        else sets.withColumn("family", lit(None).cast("long"))
    )
    keyed_sets = sets.withColumn("key", coalesce("family", col("min_hashes")[0]))
    groups = _build_groups(keyed_sets, _find_oversized_keys(keyed_sets, group_size))
    groups = materialize(groups.withColumn("group_id", monotonically_increasing_id()))

    pairs = materialize(_candidate_pairs(groups, similarity))
    candidates = _filter_groups_by_id(
        groups,
        pairs.selectExpr(
            "explode(array(query_group, group_id)) AS group_id"
        ).distinct(),
    )
    queries = candidates.selectExpr("group_id AS query_group", "content AS queries")
    cross_group_pairs = (
        pairs.join(queries, "query_group")
        .join(candidates, "group_id")
        .select("queries", "content")
    )
    edges = _find_similar_pairs(
        cross_group_pairs.unionByName(_self_pair_groups(groups)), similarity, spanning
    )
    return (
        edges.union(families.table.filter("family < set_id").select("family", "set_id"))
        if families
        else edges
    )


def _find_oversized_keys(keyed_sets: DataFrame, group_size: int) -> Lookup:
    """Return the keys whose sets do not fit in one group, with the number of groups each needs as `n_parts`."""
    return Lookup.of(
        aggregate(
            keyed_sets, ["key"], n_parts=f"ceil(sum(places) / {group_size})"
        ).filter("n_parts > 1")
    )


def _build_groups(keyed_sets: DataFrame, oversized_keys: Lookup) -> DataFrame:
    """Return one row per group, with its members and token union in `content`. Oversized keys are split by hash."""
    salt_expr = "pmod(xxhash64(key, set_id), coalesce(n_parts, 1))"
    salted = oversized_keys.join_to(keyed_sets, "key").withColumn(
        "part", expr(salt_expr)
    )
    groups = aggregate(
        salted,
        ["key", "family", "part"],
        members="collect_list(struct(set_id, tokens))",
    )
    union_expr = "sort_array(array_distinct(flatten(members.tokens)))"
    return groups.selectExpr(
        "family", f"struct(members, {union_expr} AS token_union) AS content"
    )


def _filter_groups_by_id(groups: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Semi-join the groups on `group_id` to avoid shuffling the content of unneeded groups."""
    return Lookup.of(group_ids.select("group_id")).join_to(
        groups, "group_id", "left_semi"
    )


def _self_pair_groups(groups: DataFrame) -> DataFrame:
    """Return the groups with more than one member, with null `queries` to indicate a self-comparison."""
    null_queries = lit(None).cast(groups.schema["content"].dataType)
    return groups.filter("size(content.members) > 1").select(
        null_queries.alias("queries"), "content"
    )


def _find_large_components(
    sets: DataFrame, similarity: Similarity, group_size: int
) -> Lookup | None:
    """Assign a `family` to sets in components of at least half `group_size`, using a cheap, best-effort search.

    Each MinHash splits a large cluster of near duplicates into groups differently. The edges within those groups
    then connect the cluster without any cross-group comparison.
    """
    keyed_sets = sets.withColumns(
        {"key": explode("min_hashes"), "family": lit(None).cast("long")}
    )
    oversized_keys = _find_oversized_keys(keyed_sets, group_size)
    if not oversized_keys.size_bytes:
        return None
    groups = _build_groups(
        oversized_keys.join_to(keyed_sets, "key", "left_semi"), oversized_keys
    )
    labels = connected_components(
        _find_similar_pairs(_self_pair_groups(groups), similarity, spanning=True)
    )
    large_components = Lookup.of(
        aggregate(labels, ["component"], n="count(*)").filter(f"2 * n >= {group_size}")
    )
    return Lookup.of(
        large_components.join_to(labels, "component", "left_semi").toDF(
            "set_id", "family"
        )
    )


def _candidate_pairs(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the group pairs (`query_group`, `group_id`) that share a token passing the prefix filter."""
    matrix = groups.select("group_id", explode("content.token_union").alias("token"))
    shared_tokens = materialize(
        aggregate(matrix, ["token"], n_groups="count(*)").filter("n_groups > 1")
    )
    shared_cells = salted_join(matrix, shared_tokens, "token", "inner")
    rows = aggregate(
        shared_cells,
        ["group_id"],
        shared="sort_array(collect_list(struct(token, n_groups)))",
    )
    # Prune groups that share fewer tokens with all other groups combined than their smallest member needs to match.
    sizes = groups.selectExpr(
        "group_id",
        "array_min(transform(content.members, m -> size(m.tokens))) AS smallest",
    )
    rows = materialize(
        rows.join(sizes, "group_id").filter(
            f"100L * size(shared) >= {similarity.percent}L * smallest"
        )
    )
    # All groups in a family share one `side`, and only groups on different sides are compared. A side's id is one
    # of its own group ids, so it cannot collide with the id of a group outside the family.
    sides = aggregate(
        groups.filter("family IS NOT NULL"), ["family"], side="min(group_id)"
    )
    prefix_cells = materialize(
        Lookup.of(sides)
        .join_to(_filter_groups_by_id(groups, rows), "family")
        .join(rows, "group_id")
        .selectExpr("group_id", "coalesce(side, group_id) AS side", "content", "shared")
        .mapInArrow(
            partial(_compute_prefix_cells, similarity),
            "token long, probes boolean, group_id long, side long",
        )
    )

    probes = prefix_cells.filter("probes").selectExpr(
        "token", "group_id AS query_group", "side AS query_side"
    )
    side_matches = probes.join(
        prefix_cells.select("token", "side").distinct(), "token"
    ).filter("side != query_side")
    pairs = side_matches.join(prefix_cells, ["token", "side"])
    ordered_ids = (
        "least(query_group, group_id) AS query_group",
        "greatest(query_group, group_id) AS group_id",
    )
    return pairs.selectExpr(*ordered_ids).distinct()


def _compute_prefix_cells(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells = [
            Group.from_arrow(content).prefix_cells(
                *map(np.asarray, shared.values.flatten()), similarity
            )
            for content, shared in zip(batch["content"], batch["shared"])
        ]
        tokens, probe_masks = zip(*cells)
        group_keys = batch.select(["group_id", "side"]).take(
            np.repeat(np.arange(len(batch)), list(map(len, tokens)))
        )
        columns = [
            np.concatenate(tokens),
            np.concatenate(probe_masks),
            *group_keys.columns,
        ]
        yield pa.record_batch(columns, ["token", "probes", *group_keys.column_names])


def _find_similar_pairs(
    group_pairs: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the pairs of similar sets between the `queries` and `content` groups of each row."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = []
            for queries, content in zip(batch["queries"], batch["content"]):
                group = Group.from_arrow(content)
                matches = group.open_for(
                    Group.from_arrow(queries) if queries.is_valid else group, similarity
                )
                edges.append(spanning_links(*matches) if spanning else matches)
            low, high = np.sort(np.concatenate(edges, axis=1), axis=0)
            yield pa.record_batch({"low": low[low < high], "high": high[low < high]})

    return group_pairs.mapInArrow(verify_candidates, "low long, high long")
