"""Centroid clustering of integer vectors through dictionaries of subvectors.

Vectors are cut into blocks of neighbouring dimensions. Within each batch of
rows, every block is dictionary-encoded without loss: its distinct subvectors
are stored once, and each vector keeps only their codes. A round then measures
every distinct subvector against the centroids once and gets the distances of
the vectors by adding up what their codes stand for. The encoding is written
once and read in every round; only sums per centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage

# Components become floor(SCALE * x).
SCALE = 1024
# Dimensions per block.
WIDTH = 2
# Largest size of an integer component with which squared distances surely fit a long.
LARGEST = 2**26

ENCODED = "ids array<bigint>, codes array<int>, sizes array<int>, subvectors array<bigint>"


def integer_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, values) of the vectors with ``dims`` components, none null, not finite or beyond LARGEST."""
    usable = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values"))


def lists(parts: list[np.ndarray], dtype: type) -> pa.ListArray:
    """One list that holds ``parts`` one after the other."""
    values = np.concatenate(parts).astype(dtype)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def encoder(dims: int, width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy().reshape(-1, dims)
            codes, subvectors = [], []
            for at in range(0, dims, width):
                code = np.zeros(len(values), np.int64)
                for column in values[:, at:at + width].T:
                    known, own = np.unique(column, return_inverse=True)
                    first, code = np.unique(code * len(known) + own, return_index=True, return_inverse=True)[1:]
                codes.append(code)
                subvectors.append(values[first, at:at + width])
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("vec_id"))
            yield pa.record_batch([ids, lists(codes, np.int32), lists([np.array([len(s) for s in subvectors])], np.int32),
                                   lists([s.ravel() for s in subvectors], np.int64)],
                                  ["ids", "codes", "sizes", "subvectors"])

    return encode


def blocks(row: dict, dims: int, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Dimensions, distinct subvectors and codes of each block of an encoded batch."""
    codes = row["codes"].reshape(-1, len(row["ids"]))
    start = 0
    for k, at in enumerate(range(0, dims, width)):
        here = slice(at, min(at + width, dims))
        end = start + row["sizes"][k] * (here.stop - at)
        yield here, row["subvectors"][start:end].reshape(row["sizes"][k], -1), codes[k]
        start = end


def nearest(row: dict, centroids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroid and squared distance of every vector; of equally near centroids, the first."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for here, subvectors, codes in blocks(row, centroids.shape[1], width):
        gaps = subvectors[:, None, :] - centroids[None, :, here]
        total += (gaps * gaps).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k].values if name == "ids" else batch.column(name)[k].values.to_numpy()
                   for name in batch.schema.names}


def summer(centroids: np.ndarray, width: int):
    """Number of vectors and sum of each component that each centroid gets from an encoded batch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        for row in encoded_rows(batches):
            cluster, _ = nearest(row, centroids, width)
            sums = np.empty((k, dims), np.int64)
            for here, subvectors, codes in blocks(row, dims, width):
                counts = np.bincount(codes * k + cluster, minlength=len(subvectors) * k).reshape(-1, k)
                sums[:, here] = counts.T @ subvectors
            numbers, places = np.indices((k, dims), np.int32)
            yield pa.record_batch([pa.array(x.ravel()) for x in (
                numbers, places, np.bincount(cluster, minlength=k)[numbers], sums)], ["cluster", "dim", "n", "total"])

    return add


def assigner(centroids: np.ndarray, width: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in encoded_rows(batches):
            cluster, distance = nearest(row, centroids, width)
            yield pa.record_batch([row["ids"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    return assign


def moved(encoded: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """``centroids``, each replaced by the floored mean of its vectors if it has any."""
    sums = encoded.mapInArrow(summer(centroids, width), "cluster int, dim int, n bigint, total bigint")
    new = centroids.copy()
    for row in sums.groupBy("cluster", "dim").agg(
            F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).where("n > 0").collect():
        new[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
    return new


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, seed: int = 3,
                    width: int = WIDTH) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    ``vectors`` has (vec_id, embedding); other columns are ignored. Vectors of
    another length, with a null or not finite component, or with one so large
    that distances leave the range of a long, are left out; repeated rows each
    count. The centroids start as the ``k`` vectors whose ids hash lowest with
    ``seed``. With fewer vectors there are fewer clusters, with none no rows.
    An inertia beyond the range of a long is null.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, dims)
    start = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256),
                          "values").limit(k).collect()
    centroids = np.array([row["values"] for row in start], np.int64).reshape(-1, dims)
    encoded = stage(whole.mapInArrow(encoder(dims, width), ENCODED), "subvector-codes")
    for _ in range(rounds if start else 0):
        centroids = moved(encoded, centroids, width)
    schema = "vec_id bigint, cluster int, distance bigint"
    found = encoded.mapInArrow(assigner(centroids, width), schema) if start else spark.createDataFrame([], schema)
    found = stage(found, "clusters")
    sums = {row["cluster"]: int(row["s"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda n: n if n < 2**63 else None
    figures = spark.createDataFrame(
        [(c, fits(s), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components."""
    return cluster_vectors(read(spark, folder, "embeddings"), 64)
