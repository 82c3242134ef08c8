"""Reports on supplier-confirmed prices."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import normalize_code
from orderwire.operators import documents
from orderwire.operators.keyed import aggregate, last_per_key, lookup
from orderwire.operators.matching import attach_units, line_gtin_expr
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse

_ITEM_KEY = ["sender_gln", "gtin"]


def _get_latest_daily_quotes(bodies: DataFrame) -> DataFrame:
    """Return the latest quote per supplier, GTIN and day, limiting downstream window partitions to one row per day."""
    daily_quotes = last_per_key(
        documents.extract_price_quotes(bodies),
        [*_ITEM_KEY, "quote_day"],
        "message_id, line_pos",
    )
    return daily_quotes.drop("message_id", "line_pos")


def confirmed_price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 price history per supplier and GTIN; the current row has a null ``valid_to``."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    window = "OVER (PARTITION BY sender_gln, gtin ORDER BY quote_day)"
    quotes = (
        _get_latest_daily_quotes(warehouse.read("bodies"))
        .selectExpr(
            "*",
            f"IF(net_price = lag(net_price) {window}, NULL, quote_day) AS changed_on",
        )
        .selectExpr("*", f"max(changed_on) {window} AS valid_from")
    )
    periods = aggregate(
        quotes, [*_ITEM_KEY, "valid_from", "net_price"], "count(*) AS quoted_days"
    ).selectExpr(
        "*",
        "lead(valid_from) OVER (PARTITION BY sender_gln, gtin ORDER BY valid_from) AS valid_to",
    )
    return warehouse.save("price_history", periods)


def order_price_vs_last_confirmed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each line's price per order unit with the supplier's last confirmed price before the order date.

    The as-of join runs once per supplier, GTIN and order date, using a window over the union of order dates and
    daily quotes. The result is joined back to the lines, which avoids pairing each line with every earlier quote.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    senders = warehouse.read("partners").selectExpr(
        "partner_id", f"{normalize_code('gln')} AS sender_gln"
    )
    orders = warehouse.read("purchase_orders").join(senders, "partner_id")
    lines = materialize(
        attach_units(warehouse.read("order_lines"), warehouse.read("measure_units"))
        .join(
            orders.selectExpr(
                "order_id", "sender_gln", "CAST(order_date AS DATE) AS day"
            ),
            "order_id",
            "left",
        )
        .selectExpr(
            "line_id",
            "try_cast(price * rate AS DECIMAL(18,6)) AS ordered_price",
            "sender_gln",
            f"{line_gtin_expr(warehouse.settings.gtin_type_id)} AS gtin",
            "day",
        )
    )
    order_days = lines.selectExpr(*_ITEM_KEY, "day").dropna().distinct()
    quotes = _get_latest_daily_quotes(warehouse.read("bodies")).selectExpr(
        *_ITEM_KEY, "quote_day AS day", "struct(quote_day, net_price) AS quote"
    )
    as_of_window = (
        "OVER (PARTITION BY sender_gln, gtin ORDER BY day, quote IS NOT NULL)"
    )
    effective_quotes = (
        order_days.unionByName(quotes, allowMissingColumns=True)
        .selectExpr("*", f"max(quote) {as_of_window} AS last_quote")
        .filter("quote IS NULL AND last_quote IS NOT NULL")
    )
    return lookup(lines, effective_quotes, [*_ITEM_KEY, "day"]).selectExpr(
        "line_id",
        "ordered_price",
        "last_quote.quote_day",
        "last_quote.net_price AS quoted_price",
        "ordered_price - quoted_price AS price_gap",
    )


def price_outliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    factor: int = 3,
    min_prices: int = 3,
) -> DataFrame:
    """Flag response prices at least ``factor`` times higher or lower than the median for their GTIN.

    Outliers suggest a wrong unit or a misplaced decimal point. The exact lower median is computed from cumulative
    counts over each GTIN's distinct prices.
    """
    lines = materialize(
        documents.response_lines(
            Warehouse(spark, input_dir, output_dir).read("bodies"), "gtin", "net_price"
        )
        .filter("gtin IS NOT NULL AND net_price > 0")
        .selectExpr(
            "message_id", "line_pos", f"{normalize_code('gtin')} AS gtin", "net_price"
        )
    )
    sample_sizes = aggregate(lines, ["gtin"], "count(*) AS price_count").filter(
        f"price_count >= {min_prices:d}"
    )
    price_frequencies = aggregate(lines, ["gtin", "net_price"], "count(*) AS lines")
    medians = (
        lookup(
            add_running_aggregates(
                price_frequencies, ["gtin"], ["net_price"], cheaper=("sum", "lines")
            ),
            sample_sizes,
            ["gtin"],
            "inner",
        )
        .filter("(price_count + 1) DIV 2 - coalesce(cheaper, 0) BETWEEN 1 AND lines")
        .selectExpr("gtin", "net_price AS median_price", "price_count")
    )
    direction_expr = f"""CASE WHEN net_price >= {factor:d} * median_price THEN 'HIGH'
                         WHEN {factor:d} * net_price <= median_price THEN 'LOW' END"""
    return (
        lookup(lines, medians, ["gtin"], "inner")
        .selectExpr(
            *lines.columns,
            "median_price",
            "price_count",
            f"{direction_expr} AS direction",
        )
        .filter("direction IS NOT NULL")
    )
