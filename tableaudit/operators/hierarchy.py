"""Roll up metrics over a parent-child hierarchy of any depth, which may contain cycles and unknown parents.

Uses pointer jumping. Each node has one row, whose ``jump`` column points to its ancestor 1, 2, 4, ...
levels up. Each iteration adds the node's totals to that ancestor and doubles the jump distance, so it takes
about log2(depth) iterations and never materializes the transitive closure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.skew import skew_join
from tableaudit.sources.frames import union_all
from tableaudit.sources.workspace import materialize


def roll_up(nodes: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each ``id`` with its root (``top_id``), its ``depth``, and ``metrics`` summed over its subtree.

    A node with a null or unknown ``parent_id`` is a root. Nodes whose ancestor path enters a cycle have no
    root or depth. The subtree of a node on a cycle consists of every node that leads into that cycle.
    """
    state = nodes.select(
        "id",
        F.col("parent_id").alias("jump"),
        F.col("id").alias("farthest"),
        F.col("id").alias("lowest_on_way"),
        F.lit(0).cast("long").alias("steps"),
        F.struct(*metrics).alias("own"),
        *metrics,
    )
    state = materialize(state, "hierarchy")
    prev_n_reached = None
    finished_dfs = []
    while True:
        state = materialize(_pointer_jump(state, metrics), "hierarchy")
        # A node that has found its root and was not a jump target is final, so later iterations can skip it.
        is_finished = F.col("jump").isNull() & ~F.col("is_reached")
        root_and_depth = F.col("farthest").alias("top_id"), F.col("steps").cast(
            "int"
        ).alias("depth")
        finished_dfs.append(
            state.filter(is_finished).select("id", *root_and_depth, *metrics)
        )
        state = state.filter(~is_finished)

        n_reached, n_unconverged = (
            state.filter("is_reached")
            .agg(F.count("*"), F.count_if("found_lower"))
            .first()
        )
        # Once the number of reached nodes stops decreasing, they are exactly the nodes on cycles.
        if n_reached in (0, prev_n_reached) and n_unconverged == 0:
            return union_all(finished_dfs).unionByName(
                _aggregate_cycles(state, metrics), allowMissingColumns=True
            )
        prev_n_reached = n_reached


def _pointer_jump(state: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Run one pointer jumping iteration. Each row covers the path from its node up to, but excluding, ``jump``.

    ``farthest`` is the last node on that path, at distance ``steps``. ``lowest_on_way`` is the path's minimum id,
    which is used to label the cycle (``loop``) that the path enters. Metrics cover descendants within the same distance.
    """
    ancestors = state.select(
        F.col("id").alias("jump"),
        F.struct("jump", "farthest", "lowest_on_way", "steps").alias("up"),
    )
    descendant_totals = state.groupBy(F.col("jump").alias("id")).agg(
        F.struct(*(F.sum(metric).alias(metric) for metric in metrics)).alias("below")
    )
    return (
        skew_join(state, ancestors, "jump", "left")
        .join(descendant_totals, "id", "left")
        .select(
            "id",
            "up.jump",
            F.coalesce("up.farthest", "farthest").alias("farthest"),
            F.least("up.lowest_on_way", "lowest_on_way").alias("lowest_on_way"),
            (F.col("steps") + F.zeroifnull(F.col("up.steps") + 1)).alias("steps"),
            "own",
            *(
                (F.col(metric) + F.zeroifnull(f"below.{metric}")).alias(metric)
                for metric in metrics
            ),
            F.col("below").isNotNull().alias("is_reached"),
            (F.col("up.lowest_on_way") < F.col("lowest_on_way")).alias("found_lower"),
            F.col("up.lowest_on_way").alias("loop"),
        )
    )


def _aggregate_cycles(state: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return totals for nodes without a root. Totals on cycles are recomputed because iteration overcounts them."""
    cycle_totals = state.groupBy("loop").agg(
        *(F.sum(f"own.{metric}").alias(metric) for metric in metrics)
    )
    cycle_nodes = skew_join(
        state.filter("is_reached").select("id", "loop"), cycle_totals, "loop"
    ).drop("loop")
    return cycle_nodes.unionByName(
        state.filter(~F.col("is_reached")).select("id", *metrics)
    )
