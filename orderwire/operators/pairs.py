"""Many-to-many joins with salting for skewed keys.

Adaptive query execution sizes tasks by input bytes, but a few thousand rows per side can produce millions of pairs.
Each key's output size is therefore computed from its row counts, and skewed keys are salted into a grid of tiles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderwire.operators.keyed import aggregate, lookup
from orderwire.sources.scratch import materialize

PAIRS_PER_TILE = 2**18
TILES_PER_TASK = 16


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join two deduplicated DataFrames, distributing the output of skewed keys across tasks.

    Each left row is replicated across one row of its key's grid and each right row across one column, so every pair
    is produced exactly once. Grid dimensions are proportional to the key's row counts to minimize replication.
    """
    join_keys = list(join_keys)
    tagged_keys = (
        left.selectExpr(*join_keys, "true AS is_left")
        .union(right.selectExpr(*join_keys, "false"))
        .dropna()
    )
    salt_grids = materialize(
        aggregate(
            tagged_keys,
            join_keys,
            "double(count_if(is_left)) AS n_left",
            "double(count_if(NOT is_left)) AS n_right",
        )
        .filter(f"n_left * n_right > {PAIRS_PER_TILE}")
        .selectExpr(
            *join_keys,
            "monotonically_increasing_id() AS _grid",
            f"ceil(n_left * n_right / {PAIRS_PER_TILE}) AS _tiles",
            "least(ceil(sqrt(_tiles * n_left / n_right)), _tiles) AS _rows",
            "ceil(_tiles / _rows) AS _columns",
        )
    )
    if not (num_tiles := salt_grids.selectExpr("sum(_tiles)").first()[0]):
        return left.join(right, join_keys, how)

    # An explicit partition count stops AQE from coalescing these partitions because of their small input size.
    num_partitions = max(
        num_tiles // TILES_PER_TASK,
        min(num_tiles, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    tile_keys = ["_grid", "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_axis}s) AS {salt_axis}"
        )
        replication_expr = (
            f"explode(sequence(0L, {replication_axis}s - 1)) AS {replication_axis}"
        )
        salted = lookup(df, salt_grids, join_keys, "inner").selectExpr(
            *df.columns, "_grid", salt_expr, replication_expr
        )
        return salted.repartition(num_partitions, *tile_keys)

    # Force a sort-merge join: size estimates ignore replication, so they could trigger an oversized broadcast.
    skewed_pairs = (
        salt_and_replicate(left, "_row", "_column")
        .hint("merge")
        .join(salt_and_replicate(right, "_column", "_row").drop(*join_keys), tile_keys)
    )
    non_skewed_pairs = lookup(left, salt_grids, join_keys, "left_anti").join(
        lookup(right, salt_grids, join_keys, "left_anti"), join_keys, how
    )
    return non_skewed_pairs.unionByName(skewed_pairs.drop(*tile_keys))
