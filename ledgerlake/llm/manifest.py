"""A manifest that proves what a dataset holds: a hash tree over its rows, with one root for all of them.

A node over up to ``FANOUT`` children keeps a copy of its hash state before each
child. To check a row that came back, its new digest takes its place in the
tree: each parent resumes the state before that child, reads the replacement and
the siblings to its right, and hands its own new digest upward. Siblings to the
left are never read again.

Spark builds the tree in bundles of ``BUNDLE`` nodes, two levels at a time, so no
task holds more than a bundle, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerlake.sources.tables import bounded_broadcast, store

FANOUT = 16
BUNDLE = FANOUT ** 2
_DIGEST = 64  # characters of a digest

_PATH = "array<struct<run: string, slot: int>>"


class Parent:
    """A node of the tree, with the state of its hash before each child."""

    def __init__(self, run: bytes):
        self.run = run  # the digests of the children, one after the other
        self.before = []
        state = sha256()
        for start in range(0, len(run), _DIGEST):
            self.before.append(state.copy())
            state.update(run[start:start + _DIGEST])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """The digest this node would have with another child at ``slot``."""
        state = self.before[slot].copy()
        state.update(replacement)
        state.update(self.run[(slot + 1) * _DIGEST:])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return self.run[:slot * _DIGEST], self.run[(slot + 1) * _DIGEST:]


def _levels(digests: list[bytes], whole_tree: bool) -> list[list[Parent]]:
    """The parents over the nodes of a bundle, level by level, up to the one node that stands for it.

    In a larger tree, even a bundle of one node has all its levels.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 if whole_tree else BUNDLE > FANOUT ** len(levels):
        run = b"".join(digests)
        levels.append([Parent(run[k:k + FANOUT * _DIGEST]) for k in range(0, len(run), FANOUT * _DIGEST)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 in the given order within each ``tree``, and ``total``, the number of nodes of the tree.

    Rows are sorted by ranges and numbered where they lie; only the counts of
    each range are brought together, so a tree may hold any share of the rows.
    """
    rows = store(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_row", 33).alias("_part")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part, "tree").agg(F.count("*").alias("_count"), F.min("_row").alias("_first")).select(
        "_part", "tree", (F.coalesce(F.sum("_count").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_count").over(tree).alias("total"))
    return rows.withColumn("_part", part).join(bounded_broadcast(starts, 500_000), ["_part", "tree"]).withColumn(
        "position", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _bundled(nodes: DataFrame) -> DataFrame:
    """One row per bundle: ``tree``, ``total``, ``bundle``, its ``nodes`` in order and the digest ``top`` that stands for it."""
    rest = [c for c in nodes.columns if c not in ("tree", "total", "position", "digest")]
    bundles = nodes.groupBy("tree", "total", F.expr(f"position div {BUNDLE}").alias("bundle")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *rest))).alias("nodes"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for total, members in zip(batch["total"].to_pylist(), batch["nodes"]):
                digests = members.values.field("digest").cast(pa.binary()).to_pylist()
                levels = _levels(digests, total <= BUNDLE)
                tops.append(levels[-1][0].digest if levels else digests[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.binary()).cast(pa.string())],
                                             [*batch.schema.names, "top"])

    return store(bundles.mapInArrow(reduce, StructType([*bundles.schema, StructField("top", StringType())])), "manifest-bundles")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The bundles of all trees, from the leaves up until each tree has one."""
    levels = [_bundled(nodes)]
    while levels[-1].where(F.col("total") > BUNDLE).limit(1).count():
        levels.append(_bundled(levels[-1].where(F.col("total") > BUNDLE).select(
            "tree", F.ceil(F.col("total") / BUNDLE).alias("total"), F.col("bundle").alias("position"), F.col("top").alias("digest"))))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the root of each tree."""
    tops = [level.where(F.col("total") <= BUNDLE).select("tree", F.col("top").alias("digest")) for level in levels]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest bundles with ``path``: the runs over the bundle up to the root, and the place in each.

    ``above`` has the path over the root of each tree.
    """
    paths = None
    for level in reversed(levels):
        bundles = level.where(F.col("total") <= BUNDLE).join(bounded_broadcast(above, 10_000), "tree").select(*level.columns, "path")
        if paths is not None:
            inner = level.where(F.col("total") > BUNDLE).join(paths, ["tree", "bundle"]).select(*level.columns, "path")
            bundles = bundles.union(inner)
        if level is not levels[0]:
            paths = _node_paths(bundles).withColumnRenamed("position", "bundle")
    return bundles


def _node_paths(bundles: DataFrame) -> DataFrame:
    """``tree``, ``position`` and ``path`` of every node in the given bundles."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, total, members, path in zip(*(batch[c].to_pylist() for c in ("tree", "total", "nodes", "path"))):
                levels = _levels([node["digest"].encode() for node in members], total <= BUNDLE)
                rows = []
                for at, node in enumerate(members):
                    steps = [{"run": level[at // FANOUT ** (k + 1)].run.decode(), "slot": at // FANOUT ** k % FANOUT}
                             for k, level in enumerate(levels)]
                    rows.append({"tree": tree, "position": node["position"], "path": steps + path})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    step = pa.struct([("run", pa.string()), ("slot", pa.int32())])
    schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("path", pa.list_(step))])
    return store(bundles.mapInArrow(extend, f"tree string, position long, path {_PATH}"), "manifest-paths")


def dataset_manifest(rows: DataFrame, fields: list[str], group: str, order: str,
                     received: Mapping[str, Column] | None = None) -> DataFrame:
    """Per row its ``leaf``, the ``subroot`` of its group, the ``root`` of all rows, its proof and whether it is verified.

    A leaf is the digest of ``fields``. The leaves of each ``group``, in the order
    of the column ``order``, are hashed in runs of sixteen until one digest
    remains; these subroots, in the byte order of their groups, are hashed
    likewise. ``proof_sha256`` is the digest of all siblings on the way up.
    ``received`` gives fields as they came back, by name: ``folded_root`` is the
    root that the row would lead to with them, and ``verified`` says whether
    that is the root of the manifest.

    A null group comes first. Rows with equal or null ``order`` are put in the order of
    their leaves, nulls first. Other columns are not read; the result has
    ``order`` under its own name.
    """
    back = [F.col(c) if c not in (received or {}) else received[c] for c in fields]
    leaf = row_digest([F.col(c) for c in fields])
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = store(rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"),
                               (row_digest(back) if received else leaf).alias("received")), "manifest-leaves")
    groups = _grown(_placed(leaves, ["key", "digest"]))
    subroots = _tops(groups).select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    whole = _grown(_placed(subroots, ["member"]))
    empty_path = rows.sparkSession.createDataFrame([("", [])], f"tree string, path {_PATH}")
    members = _with_paths(whole, empty_path)
    above = _node_paths(members).join(members.select("tree", F.explode("nodes").alias("node")).select(
        "tree", "node.position", F.col("node.member").alias("member")), ["tree", "position"]).select(
        F.col("member").alias("tree"), "path", F.size("path").alias("height"))
    height = above.select("height").limit(1).collect()
    return _proofs(_with_paths(groups, above.drop("height")), height[0][0] if height else 0, order, rows.schema[order])


def _proofs(bundles: DataFrame, height: int, order: str, key: StructField) -> DataFrame:
    """The result rows of all leaves; the last ``height`` steps of each path lie above the subroots."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for total, members, path in zip(batch["total"].to_pylist(), batch["nodes"], batch["path"].to_pylist()):
                leaves, received = (members.values.field(c).cast(pa.binary()).to_pylist() for c in ("digest", "received"))
                levels = _levels(leaves, total <= BUNDLE)
                upper = [(Parent(step["run"].encode()), step["slot"]) for step in path]
                tops = [levels[-1][0].digest if levels else leaves[0], *(parent.digest for parent, _ in upper)]
                outer = b"".join(part for parent, slot in upper for part in parent.siblings(slot))
                proofs, folded = [], []
                for at, digest in enumerate(received):
                    proof = sha256()
                    for k, level in enumerate(levels):
                        parent, slot = level[at // FANOUT ** (k + 1)], at // FANOUT ** k % FANOUT
                        for part in parent.siblings(slot):
                            proof.update(part)
                        digest = parent.fold(slot, digest)
                    for parent, slot in upper:
                        digest = parent.fold(slot, digest)
                    proof.update(outer)
                    proofs.append(proof.hexdigest())
                    folded.append(digest.decode())
                root = tops[-1].decode()
                yield pa.RecordBatch.from_arrays(
                    [members.values.field("key"), members.values.field("digest"),
                     pa.array([tops[len(path) - height].decode()] * len(leaves)), pa.array([root] * len(leaves)),
                     pa.array(proofs), pa.array(folded), pa.array([digest == root for digest in folded])],
                    [order, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    texts = [StructField(c, StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    schema = StructType([StructField(order, key.dataType), *texts, StructField("verified", BooleanType())])
    return bundles.mapInArrow(prove, schema)
