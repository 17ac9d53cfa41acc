import random

from standpipe.operators.graphs import components
from tests.support import assert_rows


def test_connected_components_for_long_path_and_incremental_edges(spark):
    path = random.Random(1).sample(range(10, 70), 60)
    edges = [*zip(path, path[1:]), (2, 3), (3, 2), (4, 4), (5, None)]
    initial = components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(initial, [(3, 2), *((node, 10) for node in range(11, 70))])
    merged = components(spark.createDataFrame([(69, 3)], "a long, b long"), initial)
    assert_rows(merged, [(node, 2) for node in (3, *range(10, 70))])
