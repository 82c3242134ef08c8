"""Merkle manifest: a single root digest for a whole corpus, plus an inclusion proof for each document.

Each language has a tree over its documents in id order, and a top tree combines those trees' roots, the *subroots*.
A node's digest is the SHA-256 of its children's concatenated hex digests.

The manifest is built in two passes of time-forward processing. In the bottom-up pass, each node sends its digest to
its parent's label; subroots of smaller languages stay queued until the largest tree is complete. The top-down pass
visits the labels in reverse: each node prepends one step to the proof suffix it received and forwards the result to
its children. A node has at most ``fan_out`` children, so task size is unaffected by skew across languages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderwire.llm.time_forward import LABEL_COLUMNS, LabelQueue
from orderwire.operators.keyed import aggregate, lookup_null_safe
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Leaves are step 0. The top tree starts at _TOP, above any language tree's height, and the root is sent to _END.
_TOP, _END = 64, 128
_CHILDREN_AGG = "sort_array(collect_list(child)) AS children"
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> str:
    """Return SQL for a row's leaf digest. Values are encoded as ``<byte length>:<value>`` and nulls as ``-``."""
    values = (f"string(`{column}`)" for column in columns)
    fields = (
        f"IF({value} IS NULL, '-', concat(octet_length({value}), ':', {value}))"
        for value in values
    )
    return f"sha2(concat({', '.join(fields)}), 256)"


def root_from_proof(leaf: str, proof: str = "proof") -> str:
    """Return SQL that recomputes the root by hashing ``leaf`` with the siblings in ``proof``, level by level."""
    return f"aggregate({proof}, {leaf}, (node, siblings) -> sha2(concat(siblings.before, node, siblings.after), 256))"


def _build_leaves(docs: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the labelled leaves, each with its tree's leaf count as ``width``, and the number of trees."""
    digests = materialize(
        docs.selectExpr(
            "string(lang) AS language",
            "bigint(doc_id) AS doc_id",
            f"{leaf_digest(columns)} AS digest",
        ).selectExpr("*", "monotonically_increasing_id() AS row")
    )
    widths = materialize(
        aggregate(digests, ["language"], "0 AS step", "count(*) AS width")
    )
    trees = materialize(
        add_running_aggregates(widths, ["step"], ["language"], tree=("sum", "1L"))
    )
    indexed = add_running_aggregates(
        digests, ["language"], ["doc_id", "digest", "row"], place=("sum", "1L")
    )
    leaves = lookup_null_safe(indexed, trees, ["language"], "inner").fillna(
        {"tree": 0, "place": 0}
    )
    return leaves, widths.count()


def _messages_to_parents(nodes: DataFrame, n_trees: int, fan_out: int) -> DataFrame:
    """Build a message from each node (label, width, doc_id, digest) to its parent, or to ``_END`` for the root."""
    is_subroot = f"step < {_TOP} AND width = 1"
    top_tree_position = (
        f"named_struct('step', {_TOP}, 'tree', 0L, 'place', tree, 'width', {n_trees}L)"
    )
    return nodes.selectExpr(
        f"struct(step, tree, place, doc_id, digest, {is_subroot} AS is_subroot) AS sender",
        f"IF({is_subroot}, {top_tree_position}, struct(step, tree, place, width)) AS seat",
    ).selectExpr(
        f"IF(seat.width = 1, {_END}, seat.step + 1) AS step",
        "seat.tree",
        f"seat.place DIV {fan_out} AS place",
        f"(seat.width - 1) DIV {fan_out} + 1 AS width",
        f"struct(int(seat.place % {fan_out}) AS slot, sender.*) AS child",
    )


def _message_to_child(children: DataFrame, proof: str) -> DataFrame:
    """Build a message that sends ``proof``, ``root`` and ``subroot`` to the node in each row's ``child`` column."""
    return children.selectExpr(
        *(f"child.{column}" for column in (*LABEL_COLUMNS, "doc_id", "digest")),
        "IF(child.is_subroot, child.digest, subroot) AS subroot",
        "root",
        f"{proof} AS proof",
    )


def build_manifest(
    docs: DataFrame, *, fan_out: int = 8, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Return (doc_id, leaf, subroot, root, proof) for each row of ``docs`` (doc_id, lang and the hashed ``columns``).

    ``proof`` has one entry per level, from the leaf up, holding the sibling digests ``before`` and ``after`` the
    path. The last node of a level may have fewer children, possibly just one. A single-node level is its tree's root.

    Null hashes differently from every value, including the empty string, and long text is not truncated. Null
    languages and ids sort first. Every row becomes a leaf, including duplicates; rows with the same id are ordered
    by digest. Other columns are ignored, and empty input returns no rows.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    leaves, n_trees = _build_leaves(docs, columns)
    leaf_messages = _messages_to_parents(leaves, n_trees, fan_out)

    up_queue = LabelQueue()
    messages_by_step = {_END: leaf_messages.limit(0)}
    up_queue.push(leaf_messages)
    for step, messages in up_queue.sweep():
        messages_by_step[step] = messages
        if step != _END:
            nodes = aggregate(
                messages, [*LABEL_COLUMNS, "width"], _CHILDREN_AGG
            ).selectExpr(
                "*",
                "bigint(NULL) AS doc_id",
                "sha2(concat_ws('', children.digest), 256) AS digest",
            )
            up_queue.push(_messages_to_parents(nodes, n_trees, fan_out))

    siblings = f"""struct(concat_ws('', slice(digests, 1, child.slot)) AS before,
                          concat_ws('', slice(digests, child.slot + 2, {fan_out})) AS after)"""
    root = messages_by_step[_END].selectExpr(
        "child", "string(NULL) AS subroot", "child.digest AS root"
    )
    down_queue = LabelQueue(descending=True)
    proofs = _message_to_child(root, _EMPTY_PROOF)
    down_queue.push(proofs)
    for step, proofs in down_queue.sweep():
        if step > 0:
            nodes = aggregate(
                messages_by_step[step], LABEL_COLUMNS, _CHILDREN_AGG
            ).join(proofs, list(LABEL_COLUMNS))
            children = nodes.selectExpr(
                "*", "children.digest AS digests", "explode(children) AS child"
            )
            down_queue.push(
                _message_to_child(children, f"array_prepend(proof, {siblings})")
            )
    return proofs.selectExpr("doc_id", "digest AS leaf", "subroot", "root", "proof")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, *, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Verify ``docs``, returning ``manifest`` with each recomputed root (``folded_root``) and a ``verified`` flag.

    Each entry is checked against the row with the same id and leaf digest, falling back to the modified row with
    that id and the smallest digest. If neither exists, ``folded_root`` is null. An id missing from the manifest gets
    a row whose other manifest columns are null. Both cases fail verification. Ids are matched null-safely, and
    duplicate rows count once. Nulls and text are hashed as in ``build_manifest``, other columns are ignored, and no
    rows are returned if both inputs are empty.
    """
    actual = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{leaf_digest(columns)} AS leaf",
        "true AS delivered",
    )
    combined = actual.union(manifest.selectExpr("doc_id", "leaf", "false"))
    presence_aggs = (
        "bool_or(delivered) AS delivered",
        "bool_or(NOT delivered) AS listed",
    )
    leaves = materialize(aggregate(combined, ["doc_id", "leaf"], *presence_aggs))
    per_id = aggregate(
        leaves,
        ["doc_id"],
        "min(leaf) FILTER (WHERE NOT listed) AS found",
        "bool_or(listed) AS known",
    )
    missing = leaves.filter("NOT delivered").selectExpr(
        "doc_id", "leaf", "true AS is_gone"
    )
    replacements = materialize(
        lookup_null_safe(missing, per_id.drop("known"), ["doc_id"])
    )
    return (
        lookup_null_safe(manifest, replacements, ["doc_id", "leaf"])
        .selectExpr(
            "* EXCEPT (is_gone, found)",
            f"{root_from_proof('IF(is_gone, found, leaf)')} AS folded_root",
        )
        .unionByName(
            per_id.filter("NOT known").select("doc_id"), allowMissingColumns=True
        )
        .selectExpr("*", "(folded_root = root) IS TRUE AS verified")
    )
