"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Method: spherical-cap filters. A filter is a direction; vectors that lean far enough towards it fall into its cap, and
close vectors share most of their caps. The directions are a product code: each half of the space has a small random
code book, and every pair of code words is a direction, so a vector's caps are decoded from two short score lists.
Vectors of one cap are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import checkpointed, read_table, whole_groups
from evpulse.llm.linking import components, split_groups

MIN_COSINE, SEED = 0.93, 7
#: Caps that two vectors at the threshold share on average, and unrelated vectors of one label in a cap.
SHARED_CAPS, CAP_ROWS = 12, 8
#: A vector that leans far towards fewer directions than this gets wider caps, until it has as many.
FEWEST_CAPS = 16
#: Vectors of one cap that one task compares with as many others.
GROUP_ROWS = 2048


class CapFilters:
    """Caps for ``rows`` vectors of one label in ``size`` dimensions."""

    def __init__(self, size: int, rows: int, cosine: float):
        normal = NormalDist()
        chance = min(0.02, CAP_ROWS / max(rows, 1))
        lean = normal.inv_cdf(1 - chance)  # in standard deviations of a random direction's score
        typical = lean + 1 / (lean + 1)
        both = 1 - normal.cdf((lean - cosine * typical) / math.sqrt(1 - cosine**2))
        self.words = math.ceil(math.sqrt(SHARED_CAPS / both / chance))
        self.least = lean * math.sqrt(2 / size)
        random = np.random.default_rng(SEED)
        self.books = [b / np.linalg.norm(b, axis=1, keepdims=True) for n in (size - size // 2, size // 2) if n for b in [random.standard_normal((self.words, n))]]

    def caps(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Every cap that each unit vector lies in."""
        cut = self.books[0].shape[1]
        left = vectors[:, :cut] @ self.books[0].T
        right = vectors[:, cut:] @ self.books[1].T if len(self.books) > 1 else np.zeros_like(left)
        for a, b in zip(left, right):
            least, x = self.least, ()
            while len(x) < FEWEST_CAPS:
                i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
                x, y = np.nonzero(a[i][:, None] + b[j] >= least)
                least -= 0.05 * self.least
            yield i[x] * self.words + j[y]


def compare(vectors: np.ndarray, weights: np.ndarray, caps: list[np.ndarray], cap: int, blocks: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links inside one cap: linked rows, the first row that each is connected to, and their numbers of links.

    A pair that shares an earlier cap is counted there. With ``blocks``, only rows of different blocks are compared.
    """
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if blocks is not None:
        near &= blocks[:, None] != blocks
    rows = np.flatnonzero(near.any(1))
    if not len(rows):
        return rows, rows, rows
    near = near[np.ix_(rows, rows)]
    earlier = [caps[r][caps[r] < cap] for r in rows]
    known, column = np.unique(np.concatenate(earlier), return_inverse=True)
    shares = np.zeros((len(rows), len(known) + 1), np.float32)
    shares[np.repeat(np.arange(len(rows)), list(map(len, earlier))), column] = 1
    counts = (near & (shares @ shares.T == 0)) @ weights[rows]
    root, before = np.arange(len(rows)), None
    while not np.array_equal(root, before):
        before = root
        root = np.minimum(root, np.where(near, root, len(rows)).min(1))
        root = root[root]
    return rows, rows[root], counts


def near_duplicates(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows of equal label are linked if their cosine, in double precision, is ``cosine`` or more. component_id is the
    smallest vec_id reachable by links; the row that has it is kept. Equal vectors are compared once and counted as often
    as they occur. Rows with a null label, or a vector that is null, zero, or holds a null or a value that isn't finite,
    link with nothing and are kept. Only vectors of the same length are compared.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    classes = vectors.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    classes = checkpointed(classes.withColumn("class", F.monotonically_increasing_id()))
    shapes = classes.groupBy("label", F.size("embedding").alias("size")).agg(F.count("*").alias("n")).groupBy("size").agg(F.max("n").alias("n")).orderBy("size").collect()
    filters = {r["size"]: CapFilters(r["size"], r["n"], cosine) for r in shapes}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                units = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, n).astype(np.float64)
                units /= np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                for start in range(0, len(rows), 512):
                    part = rows[start : start + 512]
                    caps = list(filters[n].caps(units[start : start + 512]))
                    at = np.repeat(np.arange(len(part)), list(map(len, caps)))
                    if len(at):
                        found, data = batch.take(pa.array(part[at])), [u.tobytes() for u in units[start : start + 512]]
                        yield pa.RecordBatch.from_arrays(
                            [found.column("label"), pa.array(np.full(len(at), n, np.int32)), pa.array(np.concatenate(caps)), found.column("class"), found.column("n"), pa.array([data[i] for i in at], pa.binary()), pa.array([caps[i] for i in at], pa.list_(pa.int64()))],
                            names=["label", "size", "cap", "class", "n", "unit", "caps"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            ids, weights, block, cap, inner = (table[c].to_numpy() for c in ("class", "n", "block", "cap", "inner"))
            changes = [c[1:] != c[:-1] for c in (table[k].to_numpy() for k in keys)]
            borders = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1), len(ids)]
            units, lists = table["unit"].to_pylist(), table["caps"].combine_chunks()
            caps, ends = lists.flatten().to_numpy(), [0, *np.cumsum(lists.value_lengths().to_numpy())]
            for a, b in zip(borders, borders[1:]):
                if b - a > 1:
                    own = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1)
                    each = [caps[i:j] for i, j in zip(ends[a:b], ends[a + 1 : b + 1])]
                    rows, roots, counts = compare(own, weights[a:b], each, cap[a], None if inner[a:b].all() else block[a:b], cosine)
                    if len(rows):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][rows]), pa.array(ids[a:b][roots]), pa.array(counts.astype(np.int64))], names=["a", "b", "n"])

    keys = ["label", "size", "cap", "part"]
    schema = f"label {dict(classes.dtypes)['label']}, size int, cap long, class long, n long, unit binary, caps array<long>"
    placed = classes.select("label", "embedding", "class", "n").mapInArrow(place, schema)
    parts = split_groups(placed, keys[:-1], "class", GROUP_ROWS).repartition(*keys).sortWithinPartitions(*keys)
    found = checkpointed(parts.mapInArrow(link, "a long, b long, n long"))
    degrees = found.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("links"))
    roots = components(found.select("a", "b")).withColumnRenamed("node", "class")
    named = classes.join(degrees, "class", "left").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = checkpointed(named.select("label", "embedding", "first", "root", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    # Written first: Spark splits the rows of a very large component only if both sides of the join come as plain rows.
    lowest = checkpointed(named.groupBy("root").agg(F.min("first").alias("component_id")))
    named = named.join(lowest, "root").select("label", "embedding", "n_links", "component_id")
    linked = vectors.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
