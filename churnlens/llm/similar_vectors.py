"""Near copies of embedding vectors, by sorted passes over random hashes and exact link counts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.tables import counted, read
from churnlens.session import materialize

COSINE = 0.93
#: Orders in which the vectors are sorted, hashes that make up the sort key of each, and directions to choose from in a hash.
PASSES, HASHES, AXES = 12, 5, 32
#: Rows of the sorted order that are compared as one block, together with the block before it.
WINDOW = 512
#: Rows of a component that meet in one task when links are counted.
SLICE_ROWS = 4096


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null, empty or zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as unit vectors in double precision."""
    out = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    out = out / np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def sort_keys(units: np.ndarray, passes: int) -> np.ndarray:
    """For each vector and pass, its hashes one after the other in one number.

    A hash names the random direction, of AXES and their opposites, that is nearest to the vector.
    """
    keys = np.zeros((len(units), passes), dtype=np.int64)
    for k in range(passes):
        for h in range(HASHES):
            axes = np.random.default_rng([k, h, units.shape[1]]).standard_normal((units.shape[1], AXES))
            along = units @ axes
            best = np.abs(along).argmax(axis=1)
            keys[:, k] = keys[:, k] * 2 * AXES + 2 * best + (along[np.arange(len(units)), best] > 0)
    return keys


def _prepare(passes: int):
    """Make vectors unit vectors and add their sort keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):  # vectors of one size share their random directions, whatever else is in the batch
                part = batch.filter(pa.array(sizes == size))
                units = directions(part.column("vector"))
                lists = [pa.ListArray.from_arrays(pa.array(x.shape[1] * np.arange(len(x) + 1), pa.int32()), pa.array(x.ravel())) for x in (units, sort_keys(units, passes))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "label", "copies")), *lists], ["node", "label", "copies", "vector", "keys"])

    return run


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def linked_to_least(linked: np.ndarray) -> np.ndarray:
    """The least row of each row's connected component, from a symmetric matrix of links with a true diagonal."""
    least = np.arange(len(linked))
    while True:
        now = np.where(linked, least, len(linked)).min(axis=1, initial=len(linked))
        now = now[now]
        if (now == least).all():
            return least
        least = now


def _window_links(cosine: float):
    """Links between sorted neighbours as edges (a, b), only as many as keep connected what the links connect."""

    def compare(before: list, block: list) -> pa.RecordBatch:
        rows = pa.Table.from_batches([*before, *block]).combine_chunks()
        node, units = rows["node"].to_numpy(), _matrix(rows["vector"])
        group = np.unique(np.stack([rows[c].to_numpy() for c in ("pass", "label", "size")]), axis=1, return_inverse=True)[1].ravel()
        linked = (units @ units.T >= cosine) & (group[:, None] == group)
        np.fill_diagonal(linked, True)
        some = np.flatnonzero(linked.sum(axis=1) > 1)
        least = linked_to_least(linked[np.ix_(some, some)])
        a, b = node[some], node[some][least]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, block, rows = [], [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                block.append(part := batch.slice(at, WINDOW - rows))
                at, rows = at + part.num_rows, rows + part.num_rows
                if rows == WINDOW:
                    yield compare(before, block)
                    before, block, rows = block, [], 0
        if block:
            yield compare(before, block)

    return run


def window_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Edges (a, b) between vectors of one label that are near each other and similar in some sorted order.

    ``vectors`` has node, label, vector (of length 1) and keys.  Each pass sorts all vectors by label and
    by one of their keys, and each vector meets its neighbours in that order.
    """
    ordered = vectors.select("node", "label", "vector", F.size("vector").alias("size"), F.posexplode("keys").alias("pass", "key"))
    order = ["pass", "label", "size", "key", "node"]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(_window_links(cosine), "a long, b long").distinct()


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def count_links(members: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(node, links): to how many rows each vector of a component is linked, its own copies but not itself included.

    ``members`` has component, node, vector (of length 1) and copies, how many rows have that vector.
    Vectors within half the threshold's angle of their component's mean direction
    are all linked to each other, so they are counted without comparing them:
    thousands of near copies cost no more than their number.  The others are
    compared with the whole component, in slices of bounded size.
    """
    means = members.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("mean"))
    members = members.join(counted(means, row_bytes=1024), "component")
    inner = _dot("vector", "mean") >= (math.cos(math.acos(cosine) / 2) + 1e-9) * F.sqrt(_dot("mean", "mean"))
    members = materialize(members.withColumn("inner", inner).drop("mean"))
    sizes = members.groupBy("component").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("together"),
                                             F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("slices"),
                                             F.ceil(F.count_if(~F.col("inner")) / SLICE_ROWS).alias("outer_slices"))
    members = members.join(counted(sizes, row_bytes=32), "component")
    slot = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    outer = members.where("not inner").select("component", (slot % F.col("outer_slices")).alias("i"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("j"), "node", "vector", "copies").toDF("_component", "_i", "_j", "_node", "_vector", "_copies")
    whole = members.where("outer_slices > 0").select("component", F.explode(F.sequence(F.lit(0), F.col("outer_slices") - 1)).alias("i"), (slot % F.col("slices")).alias("j"), "node", "vector", "copies", "inner")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        one, other = left["_node"].to_numpy(), right["node"].to_numpy()
        linked = (_matrix(left["_vector"]) @ _matrix(right["vector"]).T >= cosine) | (one[:, None] == other)
        inside = right["inner"].to_numpy()
        return pa.table({"node": np.concatenate([one, other[inside]]),
                         "links": np.concatenate([linked @ right["copies"].to_numpy(), left["_copies"].to_numpy() @ linked[:, inside]])})

    met = outer.groupBy("_component", "_i", "_j").cogroup(whole.groupBy("component", "i", "j")).applyInArrow(compare, "node long, links long")
    return members.where("inner").select("node", F.col("together").alias("links")).union(met).groupBy("node").agg((F.sum("links") - 1).alias("links"))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, passes: int = PASSES) -> DataFrame:
    """Near copies among vectors of one label: vec_id, n_links, component_id and kept, one row per input row.

    ``vectors`` has vec_id, label and embedding.  Two vectors are linked if their cosine is at least
    ``cosine``, in double precision; n_links counts the other rows linked directly, component_id is the
    least vec_id that links lead to, and the vector that bears it is kept.

    Sorted passes over random hashes find the components, and links are then
    counted within each component.  A pair is missed only if its vectors are far
    apart in every pass and no other vector connects them.  Equal vectors are one node, so copies cost no more than one.

    A vector without a label, or one that is null, empty or zero or holds a null
    or a number that isn't finite, is linked to nothing, and so are vectors of
    different sizes.  Repeated rows count as rows of their own and share one
    decision.  A row without a vec_id counts as a link but never names a component.
    """
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                      F.col("embedding").cast("array<double>").alias("vector")))
    nodes = (rows.where(F.col("label").isNotNull() & _usable(F.col("vector"))).groupBy("label", "vector")
                 .agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")))
    repeats = counted(nodes.where("copies > 1"), row_bytes=1024)
    nodes = materialize(nodes.mapInArrow(_prepare(passes), "node long, label long, copies long, vector array<double>, keys array<long>"))
    groups = counted(connected_components(window_links(nodes, cosine)).select(F.col("id").alias("node"), "component"), row_bytes=24)
    members = materialize(nodes.join(groups, "node").select("component", "node", "vector", "copies"))
    links = counted(count_links(members, cosine).join(groups, "node"), row_bytes=32)
    found = (rows.join(repeats, ["label", "vector"], "left").withColumn("node", F.coalesce("node", "row"))
                 .join(links, "node", "left").select("vec_id", F.coalesce("links", F.col("copies") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")))
    found = materialize(found)
    least = counted(found.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("component_id")), row_bytes=24)
    return (found.join(least, "component", "left").select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
                 .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return similar_vectors(read(spark, data_dir, "embeddings"))
