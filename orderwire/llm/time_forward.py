"""Time-forward processing (Chiang et al., 1995): evaluate a DAG whose labels increase along every edge.

Nodes never look up other nodes. Instead, each node sends its value to the labels that depend on it, and a priority
queue delivers the messages in label order. All of a node's inputs are therefore available when it is processed.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from orderwire.sources.scratch import materialize

# Labels are ordered by these columns. There are no edges within a step, so its nodes are processed together.
LABEL_COLUMNS = ("step", "tree", "place")


class LabelQueue:
    """An external-memory priority queue of messages, each addressed to the node identified by its ``LABEL_COLUMNS``.

    Messages are materialized in runs on shared storage, so they survive executor loss. Only the mapping from steps
    to runs is held in memory.
    """

    def __init__(self, descending: bool = False):
        self._next_of = max if descending else min
        self._runs: dict[int, list[DataFrame]] = defaultdict(list)

    def push(self, messages: DataFrame) -> None:
        """Enqueue ``messages``, which may target any steps that have not been processed yet."""
        run = materialize(messages)
        for step in run.selectExpr("collect_set(step)").first()[0]:
            self._runs[step].append(run.filter(f"step = {step}"))

    def sweep(self) -> Iterator[tuple[int, DataFrame]]:
        """Drain the queue, yielding (step, messages) in order, including messages pushed during iteration."""
        while self._runs:
            step = self._next_of(self._runs)
            yield step, reduce(DataFrame.unionByName, self._runs.pop(step))
