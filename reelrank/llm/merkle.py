"""A Merkle tree over a data set: one digest for all of it, and a proof for every row.

The rows of each group (for example a language) are numbered in order and become the leaves of
the group's tree; the roots of all groups are the leaves of the tree above them.  Every ``fanout``
consecutive nodes have the digest of their joined digests as parent.

Conditional aggregates spread the nodes that share an ancestor over slot columns.  Within such a
row, joining ``fanout`` columns and hashing them gives a parent, and leaving out a node's own
column gives its siblings.  A row covers several levels, so a tree over billions of leaves takes
few shuffles, and proofs grow from the root down without moving the leaves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored

FANOUT = 2
SLOTS = 8  # most nodes that one row holds
STEP = "struct<left: string, right: string>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values, each preceded by its length in bytes; null is ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*map(part, values)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings, level by level, from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))


def numbered(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` plus ``_tree``, ``_at`` and ``_size``: the group, the place in it, and its size.

    ``_tree`` ascends with the groups, nulls first.  Rows are sorted in ranges, so that a group
    with most rows spreads over many tasks, and only counts per range are summed up.
    """
    place = F.monotonically_increasing_id()  # the partition's number and the row's within it
    rows = stored(leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("_row", place).withColumn("_part", F.shiftright("_row", 33)), "ordered-leaves")
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_range"), "_first",
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                      F.min("_first").over(whole).alias("_tree"), F.sum("_n").over(whole).alias("_size")))
    return (rows.join(ranges, (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("_at", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_part", "_range", "_group", "_first", "_before"))


def _parents(nodes: list[str], fanout: int, level: int) -> list[str]:
    """One expression for each ``fanout`` of ``nodes``; a tree with a single node left keeps it."""
    return [f"if(_size > {fanout ** level} AND {nodes[i]} IS NOT NULL, "
            f"sha2(concat_ws('', {', '.join(nodes[i:i + fanout])}), 256), {nodes[i]})"
            for i in range(0, len(nodes), fanout)]


def _steps(nodes: list[str], fanout: int) -> list[str]:
    """For each node the digests before and after it among its parent's children."""
    def step(i: int) -> str:
        first = i - i % fanout
        left, right = (", ".join(["''", *part]) for part in (nodes[first:i], nodes[i + 1:first + fanout]))
        return f"named_struct('left', concat_ws({left}), 'right', concat_ws({right}))"
    return [step(i) for i in range(len(nodes))]


class Trees:
    """Trees over numbered leaves, one for each ``_tree``, built level by level.

    ``leaves`` has ``_tree``, ``_at``, ``_size``, ``leaf`` and any further columns.
    """

    def __init__(self, leaves: DataFrame, fanout: int = FANOUT):
        self.fanout, self.levels = fanout, 1
        while fanout ** (self.levels + 1) <= SLOTS:
            self.levels += 1
        self.width = fanout ** self.levels
        kept = [c for c in leaves.columns if c not in ("_tree", "_at", "_size")]
        nodes = leaves.select("_tree", "_at", "_size", F.struct(*kept).alias("_node"))
        largest = leaves.agg(F.max("_size")).first()[0] or 0
        self.blocks: list[DataFrame] = []
        while not self.blocks or fanout ** (self.levels * len(self.blocks)) < largest:
            self.blocks.append(self._block(nodes))
            nodes = self.blocks[-1].select("_tree", "_at", "_size", F.struct(F.col("_top").alias("leaf")).alias("_node"))
        self.roots = self.blocks[-1].select("_tree", F.col("_top").alias("subroot"))

    def _block(self, nodes: DataFrame) -> DataFrame:
        """The nodes below each ancestor in slot columns, with the digests of every level."""
        rows = (nodes.groupBy("_tree", F.expr(f"_at div {self.width}").alias("_at"), "_size")
                .agg(*(F.expr(f"any_value(if(_at % {self.width} = {i}, _node, NULL), true)").alias(f"_slot{i}")
                       for i in range(self.width))))
        for level in range(self.levels):
            found = _parents(self._names(level), self.fanout, self.levels * len(self.blocks) + level)
            rows = rows.selectExpr("*", *(f"{e} AS {c}" for e, c in zip(found, self._names(level + 1))))
        return stored(rows.withColumnRenamed(self._names(self.levels)[0], "_top"), "tree-levels")

    def _names(self, level: int) -> list[str]:
        """The columns that hold a row's digests of a level."""
        return [f"_n{level}_{i}" if level else f"_slot{i}.leaf" for i in range(self.width // self.fanout ** level)]

    def with_proofs(self, tops: DataFrame) -> DataFrame:
        """All leaves with the columns of ``tops``, whose ``proof`` leads from each root upwards.

        ``tops`` has one row for each ``_tree``.  Proofs pass from the highest blocks to the leaves.
        """
        above = tops.withColumn("_at", F.lit(0).cast("long"))
        passed = [c for c in tops.columns if c not in ("_tree", "proof")]
        levels = range(self.levels)
        steps = [_steps(self._names(level), self.fanout) for level in levels]
        ways = [", ".join(steps[level][i // self.fanout ** level] for level in levels) for i in range(self.width)]
        for done in range(len(self.blocks) - 1, -1, -1):
            # A tree with fewer levels than this row covers ends within it.
            height = " + ".join(f"int(_size > {self.fanout ** (self.levels * done + level)})" for level in levels)
            slots = ", ".join(f"named_struct('node', _slot{i}, 'slot', {i}, 'steps', slice(array({way}), 1, {height}))"
                              for i, way in enumerate(ways))
            nodes = (self.blocks[done].join(above, ["_tree", "_at"])
                     .select("_tree", "_at", *passed, "proof", F.expr(f"explode(array({slots})) AS s"))
                     .where("s.node IS NOT NULL")
                     .select("_tree", (F.col("_at") * self.width + F.col("s.slot")).alias("_at"), *passed,
                             F.concat("s.steps", "proof").alias("proof"), "s.node"))
            above = nodes if done == 0 else nodes.drop("node")
        return above.select("node.*", *passed, "proof")


def manifest(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` plus ``subroot``, ``root`` and ``proof``, the siblings from the leaf to the root.

    ``leaves`` has the digest of each row as ``leaf`` (see ``row_digest``), the columns ``group``
    and ``order``, and any others except the three that are added.  Groups and rows ascend by
    these columns, nulls first and texts by their bytes; rows that tie there ascend by ``leaf``,
    so repeated rows give the same tree in any order of arrival.  A group of one row has that row's
    digest as its ``subroot``.  An empty table gives no rows.
    """
    inner = Trees(numbered(leaves, group, [order, "leaf"]), fanout)
    roots = inner.roots.select(F.col("_tree").alias("inner"), F.col("subroot").alias("leaf"), F.lit(0).alias("all"))
    outer = Trees(numbered(roots, "all", ["inner"]), fanout)
    top = outer.roots.select("_tree", F.col("subroot").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    tops = outer.with_proofs(top).select(F.col("inner").alias("_tree"), F.col("leaf").alias("subroot"), "root", "proof")
    return inner.with_proofs(tops)


def verified(rows: DataFrame, received: str) -> DataFrame:
    """``rows`` of a manifest plus ``folded_root``, which the digest ``received`` leads to, and ``verified``."""
    return (rows.withColumn("folded_root", fold(F.col(received), F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
