from clickloom.llm.components import EDGE_FIELDS, connected_components, sparsify_edges
from tests.compare import rows_of


def test_sparsify_keeps_about_one_edge_per_node_and_preserves_components(spark):
    # Even and odd nodes form two components, each linked through three hub nodes.
    edges = [(node, node % 2 + hub) for node in range(6, 2000) for hub in (0, 2, 4)]
    sparse_edges_df = sparsify_edges(spark.createDataFrame(edges, EDGE_FIELDS))
    assert sparse_edges_df.count() < 2100
    labels = dict(rows_of(connected_components(sparse_edges_df)))
    assert (
        labels == {node: labels[node % 2] for node in range(2000)}
        and labels[0] != labels[1]
    )
