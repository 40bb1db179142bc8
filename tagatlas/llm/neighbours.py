"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in its leaf.
A query walks the tree best-bin-first: a priority queue holds the branches not
yet taken, and the closest one is opened next. How many leaves a query visits is
calibrated: for some held-out vectors the true neighbours are found by
comparing them with all rows, and the visits are widened until the wanted share
of these neighbours lies in visited leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagatlas.llm.rows import read_texts
from tagatlas.session import new_run_dir

SAMPLE_ROWS = 20_000
CALIBRATION_ROWS = 200
BRANCHES, LEAF_ROWS = 8, 40  # children of a node, and sample rows that are not split further
RECALL = 0.98
LIMBS = 32  # parts of the tree, of about as many leaves each, whose rows are compared together
BLOCK_ROWS = 4096  # vectors, and likewise queries, of one limb that a task compares at once
_TIE = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


class KMeansTree:
    """Nested k-means over unit vectors; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, seed: int = 11):
        self.children: list[tuple[np.ndarray, list[int]]] = []  # per inner node: centres, and node or ~leaf of each
        self.n_leaves = 0
        self.root = self._grow(sample, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        if len(rows) > LEAF_ROWS:
            centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                near = (rows @ centres.T).argmax(1)
                sums = np.stack([rows[near == c].sum(0) for c in range(BRANCHES)])
                sizes = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-30), centres)
            near = (rows @ centres.T).argmax(1)
            used = [c for c in range(BRANCHES) if (near == c).any()]
            if len(used) > 1:
                at = len(self.children)
                self.children.append((centres[used], []))
                self.children[at][1].extend(self._grow(rows[near == c], rng) for c in used)
                return at
        self.n_leaves += 1
        return ~(self.n_leaves - 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf at the end of the closest branches, for each unit vector."""
        node = np.full(len(vectors), self.root)
        while (node >= 0).any():
            for n in np.unique(node[node >= 0]):
                rows = np.flatnonzero(node == n)
                centres, below = self.children[n]
                node[rows] = np.array(below)[(vectors[rows] @ centres.T).argmax(1)]
        return ~node

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising on, by a priority queue over all branches seen so far."""
        queue: list[tuple[float, int]] = [(0.0, self.root)]
        while queue:
            _, node = heappop(queue)
            while node >= 0:
                centres, below = self.children[node]
                near = centres @ query
                best = int(near.argmax())
                for i, child in enumerate(below):
                    if i != best:
                        heappush(queue, (-float(near[i]), child))
                node = below[best]
            yield ~node


def usable_vector(vector: str) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
          visited: np.ndarray | None = None, leaf: np.ndarray | None = None) -> pd.DataFrame:
    """The k nearest rows of each query, its own row aside; equal scores go to the smaller id.

    With ``visited`` (query by leaf) only rows whose ``leaf`` the query visited are compared.
    """
    units, found = unit(vectors), []
    for at in range(0, len(queries), 256):
        q = unit(queries[at:at + 256])
        scores = q @ units.T
        scores[query_ids[at:at + 256, None] == ids] = -np.inf
        if visited is not None:
            scores[~visited[at:at + 256, leaf]] = -np.inf
        last = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        row, col = np.nonzero((scores >= last[:, None] - _TIE) & np.isfinite(scores))
        a, b = queries[at + row].astype(np.float64), vectors[col].astype(np.float64)
        # Summed pair by pair, so that equal vectors score equally wherever they stand.
        exact = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
        found.append(pd.DataFrame({"query_id": query_ids[at + row], "vec_id": ids[col], "score": exact}))
    out = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _visit_count(index: DataFrame, tree: KMeansTree, probes: tuple[np.ndarray, np.ndarray], k: int,
                 recall: float) -> int:
    """How many leaves a query has to visit for ``recall``, measured against a comparison with all rows."""
    shared = index.sparkSession.sparkContext.broadcast(probes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                ids, leaves = b.column(0).to_numpy(), b.column(2).to_numpy()
                near = _best(*shared.value, ids, _matrix(b.column(1)), k)
                order = np.argsort(ids, kind="stable")
                near["leaf"] = leaves[order[np.searchsorted(ids, near["vec_id"], sorter=order)]]
                yield pa.RecordBatch.from_pandas(near, preserve_index=False)

    true = _ranked(index.select("vec_id", "vector", "leaf").mapInArrow(
        compare, "query_id bigint, vec_id bigint, score double, leaf int"), k).collect()
    rank = {q: {leaf: i for i, leaf in enumerate(tree.visits(v), 1)} for q, v in zip(probes[0].tolist(), unit(probes[1]))}
    needed = np.sort([rank[r["query_id"]][r["leaf"]] for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else tree.n_leaves


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank (from 1), vec_id, score (cosine).

    ``vectors`` holds vec_id and vector (an array of numbers). Rows without id,
    and vectors that are null, zero, hold null or non-finite components or have
    another length than most, take no part. Equal scores go to the smaller
    vec_id. Where there are fewer than ``k`` other rows all are returned.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & usable_vector("vector")).distinct()
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == width["n"])
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    different = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    path = new_run_dir(spark, "vector-sample")  # stored first, or every task would send the driver that many rows
    different.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).write.parquet(path)
    sample = sorted(spark.read.parquet(path).collect(), key=lambda r: r["vec_id"])
    np.random.default_rng(5).shuffle(sample)
    ids, rows = np.array([r["vec_id"] for r in sample]), np.array([r["vector"] for r in sample])
    held_out = min(CALIBRATION_ROWS, len(rows) // 5)
    tree = KMeansTree(unit(rows[held_out:]))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaf = shared.value.leaf_of(unit(_matrix(b.column(1))))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf, pa.int32())], ["vec_id", "vector", "leaf"])

    kind = different.schema["vector"].dataType.simpleString()
    path = new_run_dir(spark, "vector-index")
    different.select("vec_id", "vector").mapInArrow(file, f"vec_id bigint, vector {kind}, leaf int").write.parquet(path)
    index = spark.read.parquet(path)
    leaves = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # one row per leaf of the tree
    sizes = np.array([leaves.get(i, 0) for i in range(tree.n_leaves)])
    visits = _visit_count(index, tree, (ids[:held_out], rows[:held_out]), k, recall) if held_out else tree.n_leaves
    plan = spark.sparkContext.broadcast((sizes, visits))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, visits = plan.value
        for b in batches:
            if b.num_rows:
                row, branch, leaves = [], [], []
                for i, q in enumerate(unit(_matrix(b.column(1)))):
                    seen, visited = 0, []
                    for n, at in enumerate(shared.value.visits(q)):
                        if n >= visits and seen > k:  # enough leaves, and enough rows besides the query's own
                            break
                        if sizes[at]:
                            visited.append(at)
                            seen += sizes[at]
                    visited = np.sort(np.array(visited, np.int64))
                    limbs, starts = np.unique(visited * LIMBS // len(sizes), return_index=True)
                    row += [i] * len(limbs)
                    branch += limbs.tolist()
                    leaves += np.split(visited, starts[1:]) if len(limbs) else []
                yield pa.RecordBatch.from_arrays(
                    [*b.take(pa.array(row, pa.int64())).columns, pa.array(branch, pa.int64()),
                     pa.array(leaves, pa.list_(pa.int64()))], ["vec_id", "vector", "limb", "leaves"])

    # One row for each limb of the tree that a query enters, however many leaves it visits there.
    queries = (usable.where(is_query).repartition(2 * spark.sparkContext.defaultParallelism)
               .mapInArrow(walk, f"vec_id bigint, vector {kind}, limb bigint, leaves array<bigint>"))
    path = new_run_dir(spark, "query-visits")
    queries.write.parquet(path)
    queries = spark.read.parquet(path)
    index = index.withColumn("limb", F.floor(F.col("leaf").cast("bigint") * LIMBS / tree.n_leaves)).withColumn(
        "leaves", F.array(F.col("leaf").cast("bigint")))
    # Both sides of a limb are dealt into blocks, and each task compares one block with one other.
    blocks = (index.groupBy("limb").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
              .join(queries.groupBy("limb").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks")), "limb"))

    def dealt(side: DataFrame, own: str, other: str, own_count: str, other_count: str) -> DataFrame:
        return (side.join(F.broadcast(blocks), "limb").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_count) - 1)))
                .select("limb", "i", "j", "vec_id", "vector", "leaves"))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        leaf = np.concatenate(rows["leaves"].to_numpy())
        visited = np.zeros((len(asked), int(leaf.max()) + 1), bool)
        for seen, leaves in zip(visited, asked["leaves"]):
            seen[leaves[leaves < len(seen)]] = True
        return _best(asked["vec_id"].to_numpy(), np.stack(asked["vector"]), rows["vec_id"].to_numpy(),
                     np.stack(rows["vector"]), k, visited, leaf)

    found = (dealt(index, "i", "j", "row_blocks", "query_blocks").groupBy("limb", "i", "j")
             .cogroup(dealt(queries, "j", "i", "query_blocks", "row_blocks").groupBy("limb", "i", "j"))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read_texts(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
