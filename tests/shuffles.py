"""Helpers for collecting shuffle metrics from executed query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute ``df`` and return the column names and row count of each shuffle."""
    df.collect()
    shuffle_stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffle_stats.append((set(node.schema().fieldNames()), records_written))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_stats


def capture_shuffle_stats(
    monkeypatch, module: object, writer_name: str
) -> list[tuple[set[str], int]]:
    """Patch a writer and return a list accumulating :func:`collect_shuffle_stats` per write."""
    shuffle_stats = []
    original_write = getattr(module, writer_name)

    def write_spy(df: DataFrame, *args, **kwargs):
        shuffle_stats.extend(collect_shuffle_stats(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(module, writer_name, write_spy)
    return shuffle_stats
