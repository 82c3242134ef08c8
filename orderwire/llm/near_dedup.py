"""Cluster near-duplicate documents: connected components of pairs whose shingle similarity meets a threshold.

Similarity is the weighted Jaccard index of two bags (multisets) of word shingles. Documents with identical bags
form one node. Nodes whose BagMinHash signatures match in a band share an LSH bucket, and every link is verified
against the full bags. Buckets are never capped or expanded into all pairs:

1. Compare each member with the first member of its bucket. This resolves nearly all buckets, regardless of size.
2. In buckets that still span several components, prune members using an upper bound on their similarity to other
   components. This resolves groups of documents whose similarity is just below the threshold.
3. Compare the remaining members exactly in tiles of bounded size, each of which returns a spanning forest. Members
   of a bucket's largest component are only tiled with those of other components.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwire.llm.arrays import to_list_array, flat_lists, parent_indices
from orderwire.llm.bag_minhash import (
    lsh_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from orderwire.llm.workers import DOCUMENT_KEY, TEXT_EXPR, map_texts
from orderwire.operators.graphs import find_connected_components
from orderwire.operators.keyed import aggregate, first_per_key, lookup, semi_join
from orderwire.sources.scratch import materialize

ROWS_PER_BAND = 5
# The band count is chosen so that LSH misses a pair exactly at the threshold with at most this probability.
MISS_PROBABILITY = 1e-6
# A tile holds two blocks of about this many shingles. Each bag counts as at least _MIN_SHINGLES, which bounds the
# number of bags per block.
BLOCK_SHINGLES = 2**18
_MIN_SHINGLES = 512


def _compute_lsh_buckets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return (doc, owner, bag, buckets, row) for each row of ``texts`` (doc, owner, text); ``row`` is a unique id."""
    band_match_prob = threshold**ROWS_PER_BAND
    n_bands = (
        1
        if band_match_prob == 1
        else math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-band_match_prob))
    )

    def hash_batch(batch):
        bags = build_shingle_bags(batch["text"], shingle_words)
        band_keys = lsh_band_keys(
            compute_signatures(bags, n_bands * ROWS_PER_BAND), ROWS_PER_BAND
        )
        buckets = to_list_array(
            band_keys.ravel(), np.arange(len(band_keys) + 1) * n_bands
        )
        return batch["doc"], batch["owner"], bags.digests(), buckets

    key_type = "struct<doc_id long, variant long>"
    schema = f"doc {key_type}, owner {key_type}, bag binary, buckets array<long>"
    return materialize(
        map_texts(texts, hash_batch, schema, 2**19).selectExpr(
            "*", "monotonically_increasing_id() AS row"
        )
    )


def _build_node_bags(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (node, units) for ``nodes`` (node, doc). Bags are larger than texts, so only these are materialized."""

    def shingle_batch(batch):
        bags = build_shingle_bags(batch["text"], shingle_words)
        return batch["node"], to_list_array(bags.units(), bags.bounds)

    node_texts = (
        lookup(texts, nodes, ["doc"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return materialize(
        map_texts(node_texts, shingle_batch, "node long, units array<long>")
    )


def _link_to_first_member(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs = members.selectExpr("first AS a", "node AS b").distinct()
    pair_bags = lookup(
        lookup(pairs, bags.toDF("b", "b_units"), ["b"], "inner"),
        bags.toDF("a", "a_units"),
        ["a"],
        "inner",
    )
    # Bind the intersection size to a lambda variable so that it is computed only once.
    jaccard_expr = "shared / (size(a_units) + size(b_units) - shared)"
    similarity_expr = f"explode(transform(array(size(array_intersect(a_units, b_units))), shared -> {jaccard_expr}))"
    return pair_bags.selectExpr("a", "b", f"{similarity_expr} AS similarity").filter(
        f"similarity >= {threshold}D"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, components, ["node"]).selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) component"
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with the bucket's minimum node as ``least``."""
    bucket_stats = aggregate(
        members,
        ["bucket"],
        "min(component) != max(component) AS mixed",
        "min(node) AS least",
    )
    return lookup(
        members, bucket_stats.filter("mixed").drop("mixed"), ["bucket"], "inner"
    )


def _filter_by_external_overlap(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, weight, shared) for members that overlap other components enough to reach the threshold."""
    shingles = lookup(
        bags, members.select("node", "component").distinct(), ["node"], "inner"
    ).selectExpr("node", "component", "size(units) AS weight", "explode(units) AS unit")
    shared_shingles = aggregate(
        shingles, ["unit"], "min(component) != max(component) AS crossing"
    ).filter("crossing")
    overlap_counts = aggregate(
        lookup(shingles, shared_shingles, ["unit"], "left_semi"),
        ["node", "weight"],
        "count(*) AS shared",
    )
    return overlap_counts.filter(f"shared / weight >= {threshold}D")


def _filter_by_similarity_bound(members: DataFrame, threshold: float) -> DataFrame:
    """Keep ``members`` (bucket, weight, shared) whose similarity upper bound in their bucket meets the threshold.

    Shingles that a candidate shares with no other component add to the union of two bags, never the intersection.
    """
    min_unshared = aggregate(members, ["bucket"], "min(weight - shared) AS unshared")
    return lookup(members, min_unshared, ["bucket"], "inner").filter(
        f"shared / (weight + unshared) >= {threshold}D"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash members (bucket, node, component, weight) into blocks and replicate them to each block pair (low, high).

    The last blocks are reserved for the bucket's largest component and are never paired with each other.
    """
    component_loads = aggregate(
        members,
        ["bucket", "component"],
        f"sum(greatest(weight, {_MIN_SHINGLES})) AS load",
    )
    block_counts = aggregate(
        component_loads,
        ["bucket"],
        "max(struct(load, component)).component AS largest",
        f"ceil((sum(load) - max(load)) / {BLOCK_SHINGLES}) AS minor_blocks",
        f"ceil(max(load) / {BLOCK_SHINGLES}) AS major_blocks",
    )
    return (
        lookup(members, block_counts, ["bucket"], "inner")
        .selectExpr(
            "bucket",
            "node",
            "component",
            "IF(component = largest, minor_blocks + pmod(xxhash64(node), major_blocks),"
            " pmod(xxhash64(node), minor_blocks)) AS block",
            "explode(sequence(0L, minor_blocks + IF(component = largest, 0, major_blocks) - 1)) AS other",
        )
        .filter("other != block")
        .selectExpr(
            "bucket",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "node",
            "component",
        )
    )


def overlaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the given sets as a symmetric matrix with a zero diagonal.

    Rare elements are counted pair by pair. Frequent elements are counted with an incidence matrix product.
    """
    max_rare_frequency = 12
    columns_per_batch = 2048
    n_sets = len(offsets) - 1
    order = np.argsort(elements)
    set_ids = parent_indices(offsets)[order]
    frequencies = np.unique(elements, return_counts=True)[1]
    element_ids = np.repeat(np.arange(len(frequencies)), frequencies)
    is_rare = np.repeat(frequencies <= max_rare_frequency, frequencies)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    rare_element_ids = element_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(max_rare_frequency, n_sets)):
        matches = np.flatnonzero(rare_element_ids[lag:] == rare_element_ids[:-lag])
        np.add.at(
            intersections.reshape(-1),
            rare_set_ids[matches] * n_sets + rare_set_ids[matches + lag],
            1,
        )
    intersections = intersections + intersections.T
    column_ids = np.unique(element_ids[~is_rare], return_inverse=True)[1]
    set_ids = set_ids[~is_rare]
    for start in range(0, column_ids.max(initial=-1) + 1, columns_per_batch):
        batch = slice(*np.searchsorted(column_ids, [start, start + columns_per_batch]))
        incidence = np.zeros((n_sets, column_ids[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], column_ids[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, 0)
    return intersections


def _find_links_in_tiles(
    tiles: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the cross-component links (a, b, similarity) in a spanning forest of each tile's similarity graph."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        shingles, offsets = flat_lists(tile["units"].combine_chunks())
        intersections = overlaps(shingles, offsets)
        weights = np.diff(offsets)
        similarity = intersections / (weights[:, None] + weights - intersections)
        adjacency = similarity >= threshold
        parent = np.arange(len(weights))
        unvisited = adjacency.any(axis=1)
        for root in np.flatnonzero(unvisited):
            frontier = np.array([root] if unvisited[root] else [], int)
            while len(frontier):
                unvisited[frontier] = False
                next_frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & unvisited
                )
                parent[next_frontier] = frontier[
                    similarity[np.ix_(frontier, next_frontier)].argmax(axis=0)
                ]
                frontier = next_frontier
        node_ids = tile["node"].to_numpy()
        component_ids = tile["component"].to_numpy()
        children = np.flatnonzero(component_ids != component_ids[parent])
        return pa.table(
            {
                "a": node_ids[parent[children]],
                "b": node_ids[children],
                "similarity": similarity[parent[children], children],
            }
        )

    tile_bags = lookup(tiles, bags, ["node"], "inner")
    return tile_bags.groupBy("bucket", "low", "high").applyInArrow(
        build_spanning_forest, "a long, b long, similarity double"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    versions: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the texts in ``docs`` and ``versions``, returning cluster assignments and verified links.

    Each text has a row (owner, row, class_size, keeper, kept), where ``owner`` is its document and ``keeper`` is the
    cluster's canonical document. Links (a, b, similarity) reference two values of ``row``.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS owner", "doc_id", "text")
    if versions is not None:
        texts = texts.union(versions.select("owner", "owner.doc_id", "text"))
    texts = texts.selectExpr(f"{DOCUMENT_KEY} AS doc", "owner", f"{TEXT_EXPR} AS text")
    hashed_texts = _compute_lsh_buckets(texts, shingle_words, threshold)
    nodes = materialize(aggregate(hashed_texts, ["bag"], "min(row) AS node"))
    representatives = hashed_texts.selectExpr("row AS node", "owner", "buckets").join(
        nodes, "node", "left_semi"
    )
    bucket_entries = representatives.selectExpr(
        "explode(buckets) AS bucket", "node", "xxhash64(owner) AS owner"
    )
    # Versions of a document always share a cluster, so buckets with a single owner need no comparison.
    has_candidates_expr = (
        "count(*) > 1" if versions is None else "min(owner) != max(owner)"
    )
    bucket_stats = aggregate(
        bucket_entries,
        ["bucket"],
        "min(node) AS first",
        "count(*) AS n",
        f"{has_candidates_expr} AS several",
    )
    bucket_entries = bucket_entries.drop("owner")
    bucket_stats = bucket_stats.filter("several").drop("several")
    members = materialize(
        lookup(bucket_entries, bucket_stats, ["bucket"], "inner").filter(
            "node != first"
        )
    )

    candidate_nodes = members.selectExpr("explode(array(first, node)) AS node")
    bags = _build_node_bags(
        semi_join(
            hashed_texts.selectExpr("row AS node", "doc"), candidate_nodes, ["node"]
        ),
        texts,
        shingle_words,
    )
    links = materialize(_link_to_first_member(members, bags, threshold))
    edges = links.select("a", "b")
    if versions is not None:
        owner_nodes = lookup(hashed_texts, nodes, ["bag"], "inner").selectExpr(
            "owner", "node AS b"
        )
        edges = edges.union(
            owner_nodes.join(
                aggregate(owner_nodes, ["owner"], "min(b) AS a"), "owner"
            ).select("a", "b")
        )
    components = find_connected_components(edges)

    members = _with_component(
        members.filter("n > 2").select("bucket", "node"), components
    )
    members = materialize(_unresolved_bucket_members(members).drop("least"))
    members = materialize(
        lookup(
            members,
            _filter_by_external_overlap(members, bags, threshold),
            ["node"],
            "inner",
        )
    )
    members = _unresolved_bucket_members(
        _filter_by_similarity_bound(members, threshold)
    )
    # Near duplicates form almost the same bucket in every band, so merge buckets with the same minimum node.
    members = materialize(
        members.selectExpr("least AS bucket", "node", "component", "weight").distinct()
    )
    tile_links = materialize(_find_links_in_tiles(_tiles(members), bags, threshold))
    if not tile_links.isEmpty():
        components = find_connected_components(
            tile_links.select("a", "b").union(components)
        )

    assignments = lookup(
        hashed_texts, _with_component(nodes, components), ["bag"], "inner"
    )
    assignments = materialize(assignments.select("owner", "row", "node", "component"))
    canonical_expr = "min(struct(owner.doc_id IS NULL, owner, row)) AS best"
    clusters = lookup(
        assignments,
        aggregate(assignments, ["component"], "count(*) AS class_size", canonical_expr),
        ["component"],
        "inner",
    )
    exact_links = assignments.filter("row != node").selectExpr(
        "node AS a", "row AS b", "1D AS similarity"
    )
    return (
        clusters.selectExpr(
            "owner",
            "row",
            "class_size",
            "best.owner AS keeper",
            "row = best.row AS kept",
        ),
        exact_links.union(links).union(tile_links),
    )


def find_near_duplicate_clusters(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, class_id, class_size, kept, n_links, similarity) for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id in the cluster, and exactly one row with that id is ``kept``. ``n_links`` counts
    the row's links (see ``find_near_duplicate_links``), and ``similarity`` is their maximum, or null if there are
    none. Words are lowercased and compared without ASCII punctuation. A text shorter than a shingle matches only the
    same words, and a text without words only the same characters. Null text is treated as empty, and long texts are
    not truncated.

    Duplicate rows are clustered like any other duplicates. Null ids sort last, so class_id is null only if all ids
    in the cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    clusters, links = _cluster_documents(docs, shingle_words, threshold)
    endpoints = links.selectExpr("explode(array(a, b)) AS row", "similarity")
    return lookup(
        clusters,
        aggregate(endpoints, ["row"], "count(*) n", "max(similarity) similarity"),
        ["row"],
    ).selectExpr(
        "owner.doc_id",
        "keeper.doc_id AS class_id",
        "class_size",
        "kept",
        "coalesce(n, 0) AS n_links",
        "similarity",
    )


def find_near_duplicate_links(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the verified pairs (class_id, doc_id, other_id, similarity) that connect each near-duplicate cluster.

    The links explain cluster membership: every document has a path to the canonical one. They are a subset of all
    similar pairs, whose number can be quadratic, and the subset depends on row order. Edge cases are handled as in
    ``find_near_duplicate_clusters``, so a duplicate row is linked to its own id.
    """
    clusters, links = _cluster_documents(docs, shingle_words, threshold)
    doc_ids = clusters.selectExpr(
        "row AS b", "keeper.doc_id AS class_id", "owner.doc_id"
    )
    other_ids = clusters.selectExpr("row AS a", "owner.doc_id AS other_id")
    links_with_ids = lookup(
        lookup(links, doc_ids, ["b"], "inner"), other_ids, ["a"], "inner"
    )
    return links_with_ids.select("class_id", "doc_id", "other_id", "similarity")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep one row of ``docs`` per near-duplicate cluster, preserving all columns regardless of their names.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON.

    ``versions`` (owner, text) holds additional texts for the documents whose ``DOCUMENT_KEY`` is ``owner``, such as
    the text before an edit that made near duplicates diverge. Documents are linked if any two of their texts are.
    """
    clusters, _ = _cluster_documents(docs, shingle_words, threshold, versions)
    duplicate_keys = (
        clusters.filter("owner != keeper").selectExpr("owner AS doc").distinct()
    )
    keyed_docs = docs.selectExpr(
        f"{DOCUMENT_KEY} AS doc",
        "to_json(struct(* EXCEPT (text))) AS others",
        "struct(*) AS row",
    )
    return (
        first_per_key(keyed_docs, ["doc"], "others")
        .join(duplicate_keys, "doc", "left_anti")
        .select("row.*")
    )
