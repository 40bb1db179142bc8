"""Near-duplicate documents: circulant MinHash for candidates, exact Jaccard similarity for links.

Two permutations suffice for a whole signature. The first scatters a document's
shingles; the second is applied once per coordinate, shifted circularly by one
more place each time, and the minimum is kept. Coordinates are grouped into
bands, and documents that agree on a band are candidates.

Candidates are never expanded into all pairs of a group. Documents with equal
shingle sets count once. In each band every document is first compared with one
leader; only documents that this leaves outside the largest component of their
band are compared with all others there, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import map_texts, read_texts
from tagatlas.session import new_run_dir

BANDS = 32
MISSED = 1e-5  # highest chance that a pair right at the threshold shares no band
BLOCK = 1000  # documents of a bucket that one task compares with as many others,
BLOCK_SHINGLES = 1_000_000  # or fewer if these are long
_TILE = 512


def rows_per_band(percent: int) -> int:
    """The most coordinates per band that still find pairs of ``percent`` similarity, but for MISSED of them."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS <= MISSED:
        rows += 1
    return rows


class Shingler:
    """Distinct word shingles of a text as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()  # ASCII letters and white space only
        if not words:
            return np.empty(0, np.uint64)
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(self.size, len(h))
        out = np.full(len(h) - size + 1, size, np.uint64)
        for i in range(size):
            out = (out ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        out.sort()  # np.unique would build a hash table first
        return out[np.append(True, out[1:] != out[:-1])]


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    scattered = (scattered ^ scattered >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    scattered ^= scattered >> np.uint32(13)
    # The second permutation multiplies, mixes and multiplies again. Its first step is taken here, once for all shifts.
    scattered *= np.uint32(0xCC9E2D51)
    shifts = np.arange(length, dtype=np.uint32)[:, None] * np.uint32(0xCC9E2D51)
    lowest = np.full(length, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), _TILE):
        p = scattered[at:at + _TILE] - shifts  # modulo 2**32: a circular shift
        p ^= p >> np.uint32(15)
        p *= np.uint32(0x1B873593)
        np.minimum(lowest, p.min(1), out=lowest)
    return lowest


def describe_sets(docs: DataFrame, shingle_words: int, rows: int) -> DataFrame:
    """Per document: n_shingles, set_key (equal for equal sets) and bands; the last two null if empty."""

    def measure():
        shingle = Shingler(shingle_words)

        def find(texts: list[str]) -> dict:
            n, keys, bands = [], [], []
            for t in texts:
                s = shingle(t)
                n.append(len(s))
                if not len(s):
                    keys.append(None), bands.append(None)
                    continue
                sig = signature(s, BANDS * rows)
                keys.append(blake2b(s.tobytes(), digest_size=16).digest())
                bands.append([xxhash.xxh3_64_intdigest(b.tobytes(), i) - 2**63
                              for i, b in enumerate(sig.reshape(BANDS, rows))])
            return {"n_shingles": np.array(n, np.int64), "set_key": pa.array(keys, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64()))}

        return find

    return map_texts(docs, measure, "n_shingles bigint, set_key binary, bands array<bigint>")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write to a new shared folder and read back, so that a lost executor costs no earlier step."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def verify_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` Jaccard similarity."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(shingle_words)
        recent = lru_cache(64)(shingle)  # rows arrive ordered by a, so its set is built once
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keep = []
                for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    x, y = recent(x or ""), shingle(y or "")
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node on an edge (a, b).

    Alternating large and small stars: each step links a node's neighbours to
    its smallest one, until nothing changes. Hot nodes are reduced by a minimum.
    """
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                    "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m")))
                                            .alias("e")).select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
        edges = _stored(small.where("u <> v").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state


class _LinkFinder:
    """Links between components among the documents of one group, at most one for each pair of components joined."""

    def __init__(self, sets: list[np.ndarray], component: list[int], percent: int):
        names, self.names = np.unique(component, return_inverse=True)
        self.root = np.arange(len(names))
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        different, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(different), bool)

    def partners(self, k: int) -> np.ndarray:
        """One similar enough document of every component that is not yet joined to that of document ``k``."""
        own = self.shingles[self.starts[k]:self.starts[k] + self.sizes[k]]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.shingles], self.starts, dtype=np.int64)
        self.marked[own] = False
        joined = self.root[self.names]
        similar = np.flatnonzero((100 * common >= self.percent * (self.sizes + self.sizes[k] - common))
                                 & (joined != joined[k]))
        others, first = np.unique(joined[similar], return_index=True)
        self.root[np.isin(self.root, others)] = joined[k]
        return similar[first]


def _links_between_components(placed: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components of documents sharing a bucket, confirmed on full sets.

    In each bucket the largest component is at home. A missing link has an end
    outside it, so only the other documents are compared with all. Both sides of a
    large bucket are cut into blocks, and each task compares one block with another.
    """
    def blocks(documents: str, shingles: str):
        return F.ceil(F.greatest(F.col(documents) / BLOCK, F.col(shingles) / BLOCK_SHINGLES)).cast("int")

    size = F.struct(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), "component")
    buckets = (placed.groupBy("bucket", "component").agg(size.alias("size")).groupBy("bucket")
               .agg(F.max("size").alias("home"), F.sum("size.n").alias("n"), F.sum("size.shingles").alias("shingles"))
               .where("n > home.n")
               .select("bucket", F.col("home.component").alias("home"), blocks("n", "shingles").alias("blocks"),
                       (F.col("n") - F.col("home.n")).alias("out"), (F.col("shingles") - F.col("home.shingles")).alias("out_shingles"))
               .withColumn("out_blocks", blocks("out", "out_shingles")).drop("out", "out_shingles"))
    buckets = _stored(buckets, "open-buckets")  # for the same reason as the leaders
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    own_out = F.pmod(F.xxhash64("rep", F.lit(1)), F.col("out_blocks")).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.col("out_blocks") - 1), lambda o: F.struct(own.alias("i"), o.alias("j")))
    as_outsider = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(i.alias("i"), own_out.alias("j")))
    places = F.when(F.col("component") == F.col("home"), as_member).otherwise(F.array_union(as_member, as_outsider))
    # Few bytes but much work: a stated number of partitions keeps them from being merged into a few tasks.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (placed.join(buckets, "bucket").select("bucket", "rep", "component", "home", F.explode(places).alias("at"))
              .select("bucket", "at.i", "at.j", "rep", "component", "home")
              .join(texts.withColumnRenamed("doc_id", "rep"), "rep").repartition(tasks, "bucket", "i", "j"))

    def compare(group: pa.Table) -> pa.Table:
        rep, component, home = (group.column(name).to_numpy() for name in ("rep", "component", "home"))
        links = []
        if (component != component[0]).any():
            finder = _LinkFinder([*map(Shingler(shingle_words), group.column("text").to_pylist())], component, percent)
            for k in np.flatnonzero(component != home):
                links += [(rep[k], rep[other]) for other in finder.partners(k)]
        return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))

    return spread.groupBy("bucket", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent``. A text with fewer
    words is one shingle; empty and null texts are linked with nothing. Rows with
    the same doc_id are one document. Rows without doc_id are kept and get no component.
    """
    rows = rows_per_band(percent)
    sets = _stored(describe_sets(docs, shingle_words, rows), "shingle-sets")
    usable = sets.where("set_key is not null and doc_id is not null")
    # Equal sets have equal sizes and bands, so any row of a set stands for all.
    reps = _stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                                                 F.first("bands").alias("bands")), "distinct-sets")
    in_bands = reps.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    # Stored, so that the join is free to split a bucket that holds a large share of all documents.
    leaders = _stored(in_bands.groupBy("bucket").agg(F.min("rep").alias("lead"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "leaders")
    shared = _stored(in_bands.join(leaders, "bucket"), "shared-buckets")
    lead_sizes = shared.where("rep = lead").select("lead", F.col("n_shingles").alias("n_lead")).distinct()
    pairs = (shared.where("rep <> lead").select("lead", "rep", "n_shingles").distinct().join(lead_sizes, "lead")
             .where(f"100 * least(n_shingles, n_lead) >= {percent} * greatest(n_shingles, n_lead)")
             .select(F.col("lead").alias("a"), F.col("rep").alias("b")))
    needed = shared.select(F.col("rep").alias("doc_id")).distinct()
    texts = _stored(docs.select("doc_id", "text").join(needed, "doc_id"), "candidate-texts")
    links = _stored(verify_pairs(pairs, texts, shingle_words, percent), "links")

    found = components(links).withColumnRenamed("node", "rep")
    # A leader has been compared with its whole bucket, so it cannot give another link there.
    placed = shared.where("rep <> lead").select("bucket", "rep", "n_shingles").join(found, "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    more = _links_between_components(placed, texts, shingle_words, percent)

    same_set = usable.join(reps.select("set_key", "rep"), "set_key").where("doc_id <> rep").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    final = components(links.unionByName(more).unionByName(same_set)).withColumnRenamed("node", "doc_id")
    return (sets.select("doc_id", "n_shingles").join(final, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, unchanged."""
    surplus = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_texts(spark, tables_dir), shingle_words=3, percent=85)
