"""Connected components of a node-token graph.

Nodes (for example accounts) link to tokens (a device id, an email); two nodes are connected
when they share a token, however long the chain. Linking each node to its tokens instead of to
every other node sharing them keeps the edge count linear even when one token is held by a
large share of the nodes.

Each round (1) gives every token the smallest label among its nodes and every node the
smallest label among its tokens, then (2) lets every node jump to its label's label. Labels
only decrease and always name a node of the same component, so the rounds end with every node
labelled by the smallest node of its component; the jump makes long chains collapse in a
logarithmic number of rounds. Every round's labels are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, token: str,
                         max_rounds: int | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``nodes``; component is the smallest node id
    in the node's component. ``edges`` holds ``(node, token)`` pairs.

    Rounds continue until no label changes; ``max_rounds`` turns a runaway into an error
    instead of a partial answer.
    """
    links = materialize(edges.select(node, token).distinct())
    labels = materialize(nodes.select(F.col(node), F.col(node).alias("label")))
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        token_min = links.join(labels, node).groupBy(token).agg(F.min("label").alias("_t"))
        node_min = links.join(token_min, token).groupBy(node).agg(F.min("_t").alias("_n"))
        hooked = labels.join(node_min, node, "left").select(
            node, F.least("label", F.coalesce("_n", "label")).alias("label"))
        target = hooked.select(F.col(node).alias("_target"), F.col("label").alias("_jump"))
        jumped = hooked.join(target, hooked["label"] == target["_target"], "left").select(
            node, F.least("label", F.coalesce("_jump", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.alias("new").join(labels.alias("old"), node).where(
            F.col("new.label") != F.col("old.label")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(node, F.col("label").alias("component"))
