"""Data quality, lineage and entity resolution reports on the buyer's master data."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import (
    explode_true_conditions,
    normalize_code,
    gtin_validation_status,
)
from orderwire.operators import documents, matching
from orderwire.operators.graphs import find_connected_components, trace_roots
from orderwire.operators.keyed import aggregate, lookup
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse


def registry_conflicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find (order number, date) keys shared by multiple orders; responses match only the chosen order.

    Partial aggregation deduplicates order IDs before the shuffle, so each group buffers only the IDs it reports.
    """
    registry = Warehouse(spark, input_dir, output_dir).read("registry")
    order_rows = (
        registry.filter(matching.IS_ORDER_ROW)
        .selectExpr(*matching.REGISTRY_ORDER_KEY_EXPRS, "doc_id")
        .dropna()
    )
    return (
        aggregate(
            order_rows,
            matching.ORDER_KEY,
            "count(*) AS message_count",
            "sort_array(collect_set(doc_id)) AS ids",
        )
        .filter("size(ids) > 1")
        .selectExpr(
            *matching.ORDER_KEY,
            "CAST(size(ids) AS BIGINT) AS order_count",
            "message_count",
            "element_at(ids, -1) AS chosen_order_id",
            "slice(ids, 1, size(ids) - 1) AS hidden_order_ids",
        )
    )


def order_line_readiness(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List order line issues that would prevent a supplier's change from being matched or applied."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    order_lines = warehouse.read("order_lines")
    gtin_type_id = warehouse.settings.gtin_type_id
    line_index = matching.build_line_index(order_lines, gtin_type_id).withColumnRenamed(
        "line_id", "winner_id"
    )
    orders = warehouse.read("purchase_orders").selectExpr(
        "order_id", "true AS order_known"
    )

    lines = order_lines.selectExpr(
        "*", f"{matching.line_gtin_expr(gtin_type_id)} AS gtin_key"
    )
    lines = matching.enrich_lines(
        lines, warehouse.read("products"), warehouse.read("measure_units")
    )
    lines = lookup(
        lines.join(orders, "order_id", "left"), line_index, ["order_id", "gtin_key"]
    )
    problem_conditions = {
        "UNKNOWN_ORDER": "order_known IS NULL",
        "UNKNOWN_PRODUCT": "product_known IS NULL",
        "UNKNOWN_UNIT": "unit_known IS NULL",
        "BAD_RATE": "unit_known AND coalesce(rate, 0) = 0",
        "NO_GTIN": "gtin_key IS NULL",
        "SHADOWED": "line_id != winner_id",
    }
    return lines.selectExpr(
        "line_id",
        f"{explode_true_conditions(problem_conditions)} AS problem",
        "order_id",
    )


def gtin_check_digits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every GTIN, and count how often it occurs in orders, catalogues and responses."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    gtin_type_id = warehouse.settings.gtin_type_id
    order_gtins = warehouse.read("order_lines").selectExpr(
        f"{matching.line_gtin_expr(gtin_type_id)} AS gtin", "'order' AS use"
    )
    catalog_gtins = matching.get_catalog_gtins(
        warehouse.read("partner_items"), gtin_type_id
    ).selectExpr("gtin_key", "'catalog'")
    response_gtins = documents.response_lines(
        warehouse.read("bodies"), "gtin"
    ).selectExpr(normalize_code("gtin"), "'response'")
    return aggregate(
        order_gtins.union(catalog_gtins)
        .union(response_gtins)
        .filter("gtin IS NOT NULL"),
        ["gtin"],
        "count_if(use = 'order') AS in_orders",
        "count_if(use = 'catalog') AS in_catalogs",
        "count_if(use = 'response') AS in_responses",
    ).selectExpr("*", f"{gtin_validation_status('gtin')} AS verdict")


def order_revision_lineage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each order's revision chain to the original order; the root is null if the chain reaches a cycle."""
    orders = Warehouse(spark, input_dir, output_dir).read("purchase_orders")
    edges = materialize(
        orders.selectExpr("order_id AS node", "previous_order_id AS parent").join(
            orders.selectExpr("order_id AS parent"), "parent"
        )
    )
    successors = trace_roots(edges)
    nodes = orders.selectExpr("order_id AS node")
    roots = nodes.join(edges, "node", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    successor_counts = aggregate(successors, ["root"], "count(*) AS successors")
    replaced_orders = edges.selectExpr("parent AS node", "true AS replaced").distinct()
    return (
        nodes.join(
            lookup(successors.union(roots), successor_counts, ["root"]), "node", "left"
        )
        .join(replaced_orders, "node", "left")
        .selectExpr(
            "node AS order_id",
            "root AS root_order_id",
            "CAST(depth AS INT) AS depth",
            "IF(root IS NULL, NULL, coalesce(successors, 0) + 1) AS family_size",
            "replaced IS NULL AS is_current",
        )
    )


def product_identity_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster duplicate product records by finding connected components over shared GTINs."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    products = warehouse.read("products").select("product_id")
    gtin_type_id = warehouse.settings.gtin_type_id
    product_gtins = materialize(
        warehouse.read("order_lines")
        .selectExpr(
            "product_id", f"{matching.line_gtin_expr(gtin_type_id)} AS gtin_key"
        )
        .union(
            matching.get_catalog_gtins(
                warehouse.read("partner_items"), gtin_type_id
            ).drop("partner_id")
        )
        .filter("gtin_key != ''")
        .distinct()
        .join(products, "product_id", "left_semi")
    )
    # Link each product to one hub product per GTIN to avoid generating all pairwise edges.
    hubs = aggregate(product_gtins, ["gtin_key"], "min(product_id) AS hub_id")
    edges = lookup(product_gtins, hubs, ["gtin_key"], "inner").selectExpr(
        "product_id AS a", "hub_id AS b"
    )
    components = find_connected_components(edges)

    members = (
        products.join(
            components.withColumnRenamed("node", "product_id"), "product_id", "left"
        )
        .join(
            aggregate(hubs, ["hub_id AS product_id"], "count(*) AS gtins"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "coalesce(component, product_id) AS cluster_id",
            "coalesce(gtins, 0) AS gtins",
        )
    )
    cluster_stats = aggregate(
        members, ["cluster_id"], "count(*) AS cluster_size", "sum(gtins) AS gtin_count"
    )
    return lookup(members, cluster_stats, ["cluster_id"]).selectExpr(
        "product_id", "cluster_id", "cluster_size", "gtin_count"
    )
