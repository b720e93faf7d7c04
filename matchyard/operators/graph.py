"""Connected components and PageRank, as iterative joins and aggregations over an edge table.

No step collects a node's neighbours, so nodes with a very high degree are safe to process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import union_all, unpivot_slots
from matchyard.runtime import iterate, create_local_df, spool

# Reusing a random order across passes fully contracts a hub; reseeding each pass would only halve it.
PASSES_PER_ORDER = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in `links(a, b)` with its `component` (smallest node id) and component `size`.

    A self-loop or a link with a null endpoint only registers the node. The algorithm applies
    randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain, which takes a
    logarithmic number of passes regardless of the graph's diameter.
    """
    edges = spool(_to_undirected_edges(links))
    contractions = []
    while not contractions or not edges.isEmpty():
        leaders = spool(
            _select_leaders(edges, seed=len(contractions) // PASSES_PER_ORDER)
        )
        contractions.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, leaders, "a"), leaders, "b"
        )
        edges = spool(_to_undirected_edges(contracted.filter("a != b")))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _replace_with_leaders(contraction, labels, "leader")
    labels = spool(labels)
    components = labels.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return lookup_join(labels, components, ["leader"], "inner").drop("leader")


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    ordered = links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return ordered.filter("a IS NOT NULL").distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader`: the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _replace_with_leaders(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "_next"), [column])
    return joined.selectExpr(
        *(
            f"coalesce(_next, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute `score`, `weight_in` and `weight_out` per `node` of `edges(source, target, weight)`.

    A dangling node (no outgoing edges) distributes its score over all nodes. Instead of summing those
    scores after every iteration, a virtual node with a null id tracks their total: it receives the
    same contributions and redistributes them evenly. An iteration is then one join and one aggregation.
    """
    edges = spool(
        edges.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))
    )
    endpoint_slots = [
        {"node": "target", "weight_in": "weight", "weight_out": "0"},
        {"node": "source", "weight_in": "0", "weight_out": "weight"},
    ]
    nodes = spool(
        unpivot_slots(edges, [], endpoint_slots)
        .groupBy("node")
        .agg(
            F.expr("sum(weight_in) AS weight_in"),
            F.expr("sum(weight_out) AS weight_out"),
        )
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(weight_out = 0)"
    ).first()
    uniform_share = f"IF(node IS NULL, {num_dangling}, 1) / {num_nodes}"

    node_ids = nodes.select("node")
    all_node_ids = node_ids.union(
        create_local_df(edges.sparkSession, [(None,)], node_ids.schema)
    )
    uniform_distribution = all_node_ids.selectExpr("node", f"{uniform_share} AS share")
    transitions = spool(
        union_all(
            [_compute_transition_probabilities(edges, nodes), uniform_distribution]
        )
    )
    new_score = F.expr(
        f"(1 - {damping}D) * {uniform_share} + {damping}D * sum(share * score) AS score"
    )

    def propagate_scores(scores: DataFrame, _: int) -> DataFrame:
        contributions = lookup_join(
            transitions,
            scores.toDF("source", "score"),
            ["source"],
            "inner",
            nulls_match=True,
        )
        return contributions.groupBy("node").agg(new_score)

    scores = iterate(
        uniform_distribution.toDF("node", "score"),
        propagate_scores,
        range(iterations),
        steps_per_job=5,
    )
    return scores.join(nodes, "node")


def _compute_transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each `source`-to-`node` `share`, copying edges into dangling nodes to the null node."""
    out_weights = nodes.selectExpr("node AS source", "weight_out")
    dangling_nodes = nodes.filter("weight_out = 0").selectExpr(
        "node AS target", "true AS dead_end"
    )
    return lookup_join(
        lookup_join(edges, out_weights, ["source"]), dangling_nodes, ["target"]
    ).selectExpr(
        "source",
        "explode(IF(dead_end, array(target, NULL), array(target))) AS node",
        "weight / weight_out AS share",
    )
