"""Analysis of the ``related_events`` links between events of the same match.

Links never cross matches, so a single shuffle by match is enough. Skewed matches fall back to joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.crowding import (
    apply_by_group_size,
    find_skewed_keys,
    repartition_by_keys,
)
from pitchlake.operators.graphs.components import (
    connected_components,
    find_component_roots,
)
from pitchlake.operators.grouped import map_groups
from pitchlake.operators.keyed import attach

_LINK_SOURCE_COLUMNS = ("match_id", "event_id", "index", "event_type")


def related_event_links(events: DataFrame) -> DataFrame:
    """Classify each distinct link as ``self``, ``dangling``, ``mutual`` or ``one_way``.

    Both directions of a link share a window partition, so ``related_events`` arrays are never copied to linked events.
    """
    skewed_keys = find_skewed_keys(_select_link_columns(events), ["match_id"])
    links = apply_by_group_size(
        _select_link_columns(events),
        skewed_keys,
        _resolve_links_by_match,
        _resolve_links_with_join,
    )
    direction_count = "count(*) OVER (PARTITION BY match_id, least(event_id, related_id), greatest(event_id, related_id))"
    return links.selectExpr(
        "match_id",
        "event_id",
        "related_id",
        f"""CASE WHEN event_id = related_id THEN 'self'
                 WHEN related_index IS NULL THEN 'dangling'
                 WHEN {direction_count} = 2 THEN 'mutual'
                 ELSE 'one_way' END AS link_status""",
        "event_type",
        "related_type",
        "related_index - index AS index_gap",
    )


def related_event_chains(events: DataFrame) -> DataFrame:
    """Assign each event to a chain: a connected component of linked events, identified by its first event."""
    skewed_keys = find_skewed_keys(_select_link_columns(events), ["match_id"])
    return apply_by_group_size(
        _select_link_columns(events),
        skewed_keys,
        _find_chains_by_match,
        _find_chains_with_joins,
    )


def _select_link_columns(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "string(match_id) AS match_id",
        "id AS event_id",
        "index",
        "type.name AS event_type",
        "related_events",
    )


def _resolve_links_by_match(events: DataFrame) -> DataFrame:
    """Resolve each distinct link's target with a window. A temporary self-link supplies each target's index and type."""
    links = (
        repartition_by_keys(events, ["match_id"])
        .distinct()
        .withColumn("lists_itself", F.expr("array_contains(related_events, event_id)"))
        .withColumn(
            "related_id",
            F.expr(
                "explode(array_union(array(event_id), coalesce(related_events, array())))"
            ),
        )
    )
    target_value_template = "max(if(event_id = related_id, {}, NULL)) OVER (PARTITION BY match_id, related_id)"
    return (
        links.filter("related_id IS NOT NULL")
        .withColumn("related_index", F.expr(target_value_template.format("index")))
        .withColumn("related_type", F.expr(target_value_template.format("event_type")))
        .filter("event_id != related_id OR lists_itself")
        .drop("lists_itself", "related_events")
    )


def _resolve_links_with_join(events: DataFrame) -> DataFrame:
    """Return the same result as ``_resolve_links_by_match`` without shuffling a whole match into one partition."""
    links = events.selectExpr(
        *_LINK_SOURCE_COLUMNS, "explode(related_events) AS related_id"
    ).filter("related_id IS NOT NULL")
    targets = events.select(*_LINK_SOURCE_COLUMNS).toDF(
        "match_id", "related_id", "related_index", "related_type"
    )
    return attach(
        links.distinct(), targets.distinct(), ["match_id", "related_id"], "left"
    )


def _find_chains_by_match(events: DataFrame) -> DataFrame:
    schema = "match_id string, event_id string, chain_id string, chain_size bigint"
    return map_groups(
        events.drop("event_type"), ["match_id"], _find_chains_in_match, schema
    )


def _find_chains_in_match(match: pa.RecordBatch) -> pa.RecordBatch:
    """Find the chains in one match. Nodes are numbered in match order, so a chain's lowest node is its first event."""
    ids = match.sort_by([("index", "ascending"), ("event_id", "ascending")])[
        "event_id"
    ].unique()
    related_ids = match["related_events"]
    src = pc.index_in(match["event_id"], ids).take(pc.list_parent_indices(related_ids))
    dst = pc.index_in(related_ids.flatten(), ids)
    roots = find_component_roots(
        len(ids), src.filter(dst.is_valid()).to_numpy(), dst.drop_null().to_numpy()
    )
    match_id = pa.repeat(match["match_id"][0], len(ids))
    sizes = np.bincount(roots)[roots]
    return pa.record_batch(
        {
            "match_id": match_id,
            "event_id": ids,
            "chain_id": ids.take(roots),
            "chain_size": sizes,
        }
    )


def _find_chains_with_joins(events: DataFrame) -> DataFrame:
    resolved_links = _resolve_links_with_join(events).filter(
        "related_index IS NOT NULL"
    )
    edges = resolved_links.selectExpr(
        "struct(match_id, index, event_id) AS src",
        "struct(match_id, related_index AS index, related_id AS event_id) AS dst",
    )
    components = connected_components(edges).selectExpr(
        "node.match_id", "node.event_id", "root.event_id AS chain_id"
    )
    chain_sizes = components.groupBy("match_id", "chain_id").agg(
        F.count("*").alias("chain_size")
    )
    chained_events = attach(components, chain_sizes, ["match_id", "chain_id"])
    all_events = events.select("match_id", "event_id").distinct()
    return attach(
        all_events, chained_events, ["match_id", "event_id"], "left"
    ).selectExpr(
        "match_id",
        "event_id",
        "coalesce(chain_id, event_id) AS chain_id",
        "coalesce(chain_size, 1) AS chain_size",
    )
