"""Message passing along the edges of a bipartite graph."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.sizes import get_rows_per_task
from cinetally.operators.skew import HotKeys
from cinetally.session import scoped_settings
from cinetally.workspace import materialize

BLOCK = "_block"

# Each extra block replicates more node values, so a block holds this many regular tasks' rows.
_TASKS_PER_BLOCK = 3

# Edges are sorted by far node, so aggregating on that side needs no hash table.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


class BipartiteGraph:
    """A bipartite graph whose edges are partitioned once into a few large blocks for iteration.

    The first side ("near") is the partition key and should have more nodes than the second ("far").
    A near node's edges share one block and are aggregated without a shuffle; only hot nodes span
    blocks. A far node's value is sent once to each block that needs it, and each block returns one
    partial aggregate.

    The cached blocks are backed by a materialized table, so Spark can recompute them after an
    executor loss. Use the graph as a context manager, and checkpoint results before exiting.
    """

    def __init__(
        self, edges: DataFrame, sides: Sequence[str] = ("user_id", "movie_id")
    ):
        self.spark = edges.sparkSession
        self.edges = materialize(edges)
        self._near, self._far = sides
        self._hot = HotKeys.find(self.edges, [self._near])
        num_near_nodes = self.edges.agg(F.approx_count_distinct(self._near)).first()[0]
        cores = self.spark.sparkContext.defaultParallelism
        waves = math.ceil(
            num_near_nodes / (cores * _TASKS_PER_BLOCK * get_rows_per_task(self.spark))
        )
        self.num_blocks = cores * max(waves, 1)

    def __enter__(self) -> Self:
        salted = self._block_of(self._near, self._far)
        unsalted = self._block_of(self._near)
        edges = self.edges.withColumn(
            BLOCK, F.when(self._hot.is_hot(), salted).otherwise(unsalted)
        )
        with ExitStack() as stack:
            stack.enter_context(scoped_settings(self.spark, _SORT_AGGREGATE_CONF))
            self._blocks = self._dealt(edges).sortWithinPartitions(self._far, BLOCK)
            routes = self._blocks.select(self._far, BLOCK).distinct()
            self._routes = routes.repartition(self.num_blocks, self._far)
            for df in (self._blocks, self._routes):
                stack.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
            self._routes.count()
            self._held = stack.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def num_nodes(self, side: str) -> int:
        """Count the nodes on one side."""
        return self.per_node(side, degree=F.count("*")).count()

    def per_node(self, side: str, **aggregates: Column) -> DataFrame:
        """Aggregate edge columns for each node on one side."""
        return self._gather(self._blocks, side, aggregates).drop(BLOCK)

    def send(self, values: DataFrame, **aggregates: Column) -> DataFrame:
        """Join one side's numeric `values` to the edges and aggregate by the other side.

        Nodes without a row in `values` contribute nothing.
        """
        target_side = self._near if self._far in values.columns else self._far
        return self._gather(self._attach(values), target_side, aggregates).drop(BLOCK)

    def round_trip(
        self,
        values: DataFrame,
        near_aggregates: Mapping[str, Column],
        **far_aggregates: Column
    ) -> DataFrame:
        """Aggregate far-node `values` by near node, then aggregate those results by far node.

        The intermediate near-node results stay in their blocks.
        """
        return self._gather(
            self.answers(values, near_aggregates), self._far, far_aggregates
        )

    def answers(
        self,
        values: DataFrame,
        aggregates: Mapping[str, Column],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return each edge with its `BLOCK` and its near node's aggregates of far-node `values`.

        `transform` may derive new columns from the aggregates, but must keep the key columns.
        """
        return self._attach(
            transform(self._gather(self._attach(values), self._near, aggregates))
        )

    def _attach(self, values: DataFrame) -> DataFrame:
        if self._far in values.columns:
            replicated = self._dealt(
                self._routes.join(values.hint("shuffle_hash"), self._far)
            )
            return self._blocks.join(replicated.hint("merge"), [self._far, BLOCK])
        if BLOCK not in values.columns:
            all_block_ids = F.sequence(F.lit(0), F.lit(self.num_blocks - 1))
            block_ids = F.when(self._hot.is_hot(), all_block_ids)
            block_ids = block_ids.otherwise(F.array(self._block_of(self._near)))
            values = self._dealt(values.withColumn(BLOCK, F.explode(block_ids)))
        return self._blocks.join(values.hint("shuffle_hash"), [self._near, BLOCK])

    def _gather(
        self, edges: DataFrame, side: str, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        keys = [side, BLOCK] if side == self._near and not self._hot else [side]
        return edges.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def _block_of(self, *keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.num_blocks)).cast("int")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.num_blocks, BLOCK)
