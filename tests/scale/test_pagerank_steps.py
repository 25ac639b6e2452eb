"""Test that PageRank iterates on numeric node ids regardless of the node labels."""

from __future__ import annotations

import pytest

from tests.support import rows
from tillwise.operators import graphs


def test_iterations_use_numeric_ids_and_result_restores_labels(spark, monkeypatch):
    original_step = graphs._pagerank_step
    edge_dtypes = set()

    def step_spy(edges_df, *args):
        edge_dtypes.update(dtype for _, dtype in edges_df.dtypes)
        return original_step(edges_df, *args)

    monkeypatch.setattr(graphs, "_pagerank_step", step_spy)
    result_df = graphs.weighted_pagerank(spark.sql("VALUES ('hat', 'scarf', 5L)"))
    assert edge_dtypes == {"bigint"}
    assert result_df.columns == ["node", "link_count", "link_weight", "score"]
    assert dict(rows(result_df, "node", "score")) == pytest.approx(
        {"hat": 0.5, "scarf": 0.5}
    )
