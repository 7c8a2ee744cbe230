"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. This never splits or merges components and shrinks them by a constant factor on
average, so even a long chain needs a number of iterations that is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.lookup import join_lookups
from tillhouse.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by ``edges`` (``a``, ``b``).

    The component ID is one of the component's nodes, chosen arbitrarily but deterministically.
    """
    edges = _deduplicate_edges(edges)
    mappings = [_choose_representatives(edges, seed=0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))

    # Compose the mappings in reverse so that the smaller, later ones are joined first.
    components = mappings.pop()
    while mappings:
        final_mapping = components.toDF("component", "final")
        joined_df = join_lookups(mappings.pop(), {"component": final_mapping})
        components = materialise(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialise(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def make_sort_key(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("name")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(make_sort_key("a"), make_sort_key("b")).alias("ticket"),
    )
    return materialise(
        candidates.groupBy("node").agg(F.min("ticket")["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = join_lookups(
        edges,
        {
            endpoint: mapping.toDF(endpoint, f"new_{endpoint}")
            for endpoint in ("a", "b")
        },
    )
    return _deduplicate_edges(mapped_edges.select("new_a", "new_b").toDF("a", "b"))
