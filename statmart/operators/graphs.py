"""Connected components and PageRank. Iterations checkpoint to scratch tables, so a lost executor costs one step."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from statmart.operators.joins import HotKeys, compute_skew_threshold, salted_join
from statmart.sources.scratch import as_one_step, materialize, materialize_with_metrics

_STEPS_PER_WRITE = 8
# Floating-point summation order can vary the score of a node with billions of neighbours by up to this fraction.
_ROUNDING_TOLERANCE = 1e-10


@as_one_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`node`, `other`) with its `component` (minimum id) and its `size`.

    Each phase contracts the graph by merging every node into the first node within two hops, in a new pseudo-random
    order (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). The graph
    shrinks geometrically regardless of diameter, and a hub and all its neighbours are contracted in a single phase.
    """
    edge_pair = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    links = edges.select(inline(edge_pair))
    levels = []
    for phase in count():
        links, metrics = materialize_with_metrics(
            links.filter("node != other").distinct(), links=F.count("*")
        )
        if not metrics["links"]:
            break
        hot_keys = HotKeys.find(
            links,
            ["node"],
            compute_skew_threshold(edges.sparkSession, metrics["links"]),
            split_by=["other"],
        )
        leaders = materialize(_elect_leaders(links, hot_keys, phase))
        levels.append(leaders)
        for _ in range(2):
            links = hot_keys.join(links, leaders).select(
                col("other").alias("node"), col("leader").alias("other")
            )

    roots = levels.pop() if levels else links.withColumnRenamed("other", "leader")
    for leaders in reversed(levels):
        leader_roots = roots.select(
            col("node").alias("leader"), col("leader").alias("root")
        )
        roots = salted_join(
            leaders, leader_roots, ["leader"], "left", split_by=["node"]
        )
        roots = roots.select("node", coalesce("root", "leader").alias("leader"))
    roots = materialize(roots) if levels else roots
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["leader"], split_by=["node"]).drop("leader")


def _elect_leaders(links: DataFrame, hot_keys: HotKeys, phase: int) -> DataFrame:
    def priority(column: str) -> Column:
        return xxhash64(lit(phase), column)

    min_neighbours = links.groupBy("node").agg(
        min_by("other", priority("other")).alias("first")
    )
    local_leader = when(priority("node") < priority("first"), col("node")).otherwise(
        col("first")
    )
    candidates = hot_keys.join(links, min_neighbours.withColumn("first", local_leader))
    return candidates.groupBy(col("other").alias("node")).agg(
        min_by("first", priority("first")).alias("leader")
    )


@as_one_step
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (`node`, `target`, `weight`), to a relative tolerance.

    Scores sum to 1, and a dangling node distributes its score over all nodes. The dangling and teleport terms are the
    same for every node, so up to a constant factor the scores solve `x = 1 + damping * inflow(x)`. This form needs no
    global sum per iteration, so several iterations run in one job. Once an iteration changes no score by more than
    `e`, every score has a relative error of at most `e`; normalising at most doubles that.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    edge_probs = salted_join(edges, out_weights, ["node"])
    edge_probs = edge_probs.select(
        "node", "target", (col("weight") / col("out_weight")).alias("share")
    )
    # Zero-weight self-loops (non-null `dead_end`) carry each node and its previous score through every iteration.
    self_loops = nodes.join(out_weights, "node", "left").select(
        "node",
        col("node").alias("target"),
        lit(0.0).alias("share"),
        isnull("out_weight").alias("dead_end"),
    )
    transitions, metrics = materialize_with_metrics(
        self_loops.unionByName(edge_probs, allowMissingColumns=True),
        total=F.count("dead_end"),
        stuck=count_if("dead_end"),
    )
    n_nodes = metrics["total"]
    scores = transitions.filter(isnotnull("dead_end")).select(
        "node", lit(1.0).alias("score")
    )
    if not n_nodes:
        return scores
    hot_keys = HotKeys.find(transitions, ["node"], split_by=["target"])
    while True:
        base_score = (
            (1 - damping) * metrics["total"] + damping * metrics["stuck"]
        ) / n_nodes
        scores = scores.withColumn("score", col("score") / base_score)
        for _ in range(_STEPS_PER_WRITE):
            # Each iteration leaves the scores partitioned for the next join; a broadcast would only add a stage.
            contributions = hot_keys.join(
                transitions, scores.select("node", "score").hint("merge")
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(
                (1 + damping * F.sum(col("share") * col("score"))).alias("score"),
                F.sum(when(isnotnull("dead_end"), col("score"))).alias("previous"),
                bool_or("dead_end").alias("dead_end"),
            )
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            stuck=F.sum(col("score") * col("dead_end").cast("int")),
            change=F.max(
                F.abs(col("score") - col("previous"))
                - _ROUNDING_TOLERANCE * col("score")
            ),
        )
        if metrics["change"] <= tolerance / (2 + tolerance):
            return scores.select(
                "node", (col("score") / metrics["total"]).alias("score")
            )
