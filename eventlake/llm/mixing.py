"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight. A node that cannot fill its share
(its texts, repeated up to the allowed number of epochs, are too short)
leaves the rest to its siblings; only what the siblings cannot take either
moves up to the siblings of their parent. Each leaf then reads its documents in
a seeded order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import WORD, numbered, other_columns
from eventlake.plans.workspace import checkpointed

OTHER = "*"


@dataclass(frozen=True)
class Level:
    """One level of the tree: the value of a row and the weight of each value.

    Values without a weight of their own, null among them, share one node,
    ``*``, with its weight (default 1). So the tree is never larger than its
    description.
    """

    name: str
    value: Column
    weights: dict[str, float] = field(default_factory=dict)

    def node(self) -> Column:
        return F.when(self.value.isin(list(self.weights)), self.value).otherwise(F.lit(OTHER))


def fill(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Share ``budget`` by weight, none above its ``room``; what one cannot take goes to the others."""
    shares, open_ = [0.0] * len(room), [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_ and budget > 0:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= room[i]]
        if not full:
            for i in open_:
                shares[i] = unit * weights[i]
            break
        for i in full:
            shares[i] = room[i]
            budget -= room[i]
        open_ = [i for i in open_ if i not in full]
    return shares


def leaf_budgets(levels: list[Level], tokens: dict[tuple[str, ...], int], budget: float, epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens to draw from each leaf; ``tokens`` holds what each leaf has."""
    if not levels:
        return {path: min(budget, epochs * n) for path, n in tokens.items()}
    nodes: dict[str, dict[tuple[str, ...], int]] = {}
    for path, n in sorted(tokens.items()):
        nodes.setdefault(path[0], {})[path[1:]] = n
    weight = [levels[0].weights.get(name, 1.0) for name in nodes]
    shares = fill(budget, weight, [epochs * _room(levels[1:], below) for below in nodes.values()])
    out = {}
    for (name, below), share in zip(nodes.items(), shares):
        out |= {(name, *rest): b for rest, b in leaf_budgets(levels[1:], below, share, epochs).items()}
    return out


def _room(levels: list[Level], tokens: dict[tuple[str, ...], int]) -> int:
    """Tokens below a node, without branches of weight zero."""
    return sum(n for path, n in tokens.items() if all(level.weights.get(name, 1.0) > 0 for level, name in zip(levels, path)))


def mixed(docs: DataFrame, levels: list[Level], share: float = 1.0, epochs: int = 2, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the mixture draws, with their ``epoch`` (from 0).

    The budget is ``share`` times the words of all texts. A leaf's last epoch
    stops at the first document that reaches its budget. A row drawn in several
    epochs is returned once for each.

    A null or empty text has no words; it is drawn with the documents around
    it (a leaf of such texts alone is drawn once). Rows alike in id and text are drawn together. An input column
    ``epoch`` is replaced. An empty table gives an empty result.

    Only word counts and seeded hashes are shuffled, never texts. A leaf's
    budget is met by sums over 4,096 ranges of the hash; single documents are
    put in order within one of these ranges only.
    """
    leaf = F.concat_ws("\x1f", *(level.node() for level in levels))
    base = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    n_words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpointed(docs.select(leaf.alias("_leaf"), base.alias("_base"), n_words.alias("_words")))

    found = {tuple(r["_leaf"].split("\x1f")): r["n"] for r in rows.groupBy("_leaf").agg(F.sum("_words").alias("n")).collect()}
    budgets = leaf_budgets(levels, found, share * sum(found.values()), epochs)
    plan = [("\x1f".join(p), int(b // found[p]), float(b - found[p] * (b // found[p]))) if found[p] else ("\x1f".join(p), 1, 0.0) for p, b in budgets.items()]
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "_leaf string, _full int, _rest double"))

    order = F.xxhash64("_base", "_full")
    partial = rows.join(plan, "_leaf").where("_rest > 0").withColumn("_order", order).withColumn("_range", F.shiftright("_order", 52))
    ranges = partial.groupBy("_leaf", "_range").agg(F.sum("_words").alias("_sum"), F.first("_rest").alias("_rest"))
    before = F.sum("_sum").over(Window.partitionBy("_leaf").orderBy("_range")) - F.col("_sum")
    last = ranges.withColumn("_before", before).where("_before < _rest and _before + _sum >= _rest").select("_leaf", "_range", "_before")
    inside = partial.join(F.broadcast(last), ["_leaf", "_range"])
    earlier = F.sum("_words").over(Window.partitionBy("_leaf").orderBy("_order")) - F.sum("_words").over(Window.partitionBy("_leaf", "_order"))
    cuts = inside.withColumn("_earlier", F.col("_before") + earlier).where("_earlier < _rest").groupBy("_leaf").agg(F.max("_order").alias("_cut"))
    cuts = plan.join(checkpointed(cuts), "_leaf", "left")

    inner = numbered(other_columns(docs, "epoch"))
    drawn = docs.select(*[F.col(c).alias(n) for c, n in inner.items()], leaf.alias("_leaf"), base.alias("_base")).join(F.broadcast(cuts), "_leaf")
    copies = F.col("_full") + F.coalesce(order <= F.col("_cut"), F.lit(False)).cast("int")
    epochs_drawn = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("epoch")
    return drawn.withColumn("_copies", copies).where("_copies > 0").select(*[F.col(n).alias(c) for c, n in inner.items()], epochs_drawn)
