"""Near-duplicate embeddings with inverted lists and product quantisation.

Unit vectors are dealt to cells around coarse centres. A list holds, for each of
its vectors, the codes of its residual in several subspaces and how far the
coded vector is off. A vector is compared with its own list and with every
other that can hold one close enough: no vector in a cell lies nearer than the
plane half-way to the cell's centre. There, distances to what the codes stand for
come from matrix products, for many vectors at once. Less the coding error they never
exceed the true distances, so exact cosines of the pairs that pass give every link,
and none is missed.

Equal vectors are compared once and count as often as they occur. The centres
and codes are fitted on at most ``SAMPLE`` vectors; they affect speed only.

Edge cases: vectors that are null, zero or hold null or non-finite components
link with nothing. All others must have the same length. An empty table gives an
empty result. Columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import checkpoint
from .vectors import closest, k_means, matrix, unit, usable

SAMPLE = 20_000
SUBSPACES = 8
CODES = 256
# Vectors of a list, and vectors compared with it, that meet in one task at most, about.
BLOCK = 2000
# Components of all pairs that are looked at together, about.
PAIRED = 4_000_000


class Quantizer(NamedTuple):
    centres: np.ndarray
    codebooks: list[np.ndarray]

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cells, codes, and distances between the rows and what their codes stand for."""
        cells = closest(rows, self.centres)
        parts = np.array_split(rows - self.centres[cells], len(self.codebooks), axis=1)
        codes = np.stack([closest(p, book) for p, book in zip(parts, self.codebooks)], axis=1)
        errors = sum(((p - book[c]) ** 2).sum(axis=1) for p, book, c in zip(parts, self.codebooks, codes.T))
        return cells, codes.astype(np.uint8), np.sqrt(errors)

    def decode(self, cell: int, codes: np.ndarray) -> np.ndarray:
        """The vectors that a cell's codes stand for."""
        return self.centres[cell] + np.concatenate([book[c] for book, c in zip(self.codebooks, codes.T)], axis=1)

    def cells_within(self, rows: np.ndarray, cells: np.ndarray, reach: float) -> list[np.ndarray]:
        """The cells, from each row's own on, that can hold vectors within reach of it."""
        found = []
        apart = np.sqrt(squared_distances(self.centres, self.centres))
        for part in np.array_split(np.arange(len(rows)), len(rows) // 1024 + 1):
            squares, own = squared_distances(rows[part], self.centres), cells[part]
            # Half-way planes: (d2 - d1) / 2 |c2 - c1| is the distance to the one between two centres.
            near = squares - squares[np.arange(len(part)), own][:, None] <= 2 * reach * apart[own] + 1e-9
            near &= np.arange(len(apart)) >= own[:, None]
            found.extend(map(np.flatnonzero, near))
        return found


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.maximum(0, (rows ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * rows @ others.T)


def fit(vectors: DataFrame, rows: int) -> Quantizer:
    """Fit on at most ``SAMPLE`` of the ``rows`` vectors."""
    sample = (vectors.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow())
    points = unit(matrix(sample["embedding"]))
    centres = k_means(points, int(max(1, min(1024, rows ** 0.5 / 4))))
    residuals = np.array_split(points - centres[closest(points, centres)], min(SUBSPACES, points.shape[1]), axis=1)
    return Quantizer(centres, [k_means(part, CODES, 5) for part in residuals])


def compare(listed: pa.Table, visiting: pa.Table, quantizer: Quantizer, cosine: float) -> pa.Table:
    """Links between a block of one list and the vectors that visit it, as counts and as a forest.

    Each vector gets how many others it has links with, and the smallest one it is
    connected to within the block.
    """
    ids, guests = listed["vec_id"].to_numpy(), visiting["guest_id"].to_numpy()
    rows, points = matrix(listed["embedding"]), matrix(visiting["point"])
    sizes, points_sizes = np.linalg.norm(rows, axis=1), np.linalg.norm(points, axis=1)
    codes = np.stack([np.frombuffer(c, np.uint8) for c in listed["codes"].to_pylist()])
    errors, cell, home = listed["error"].to_numpy(), listed["cell"][0].as_py(), visiting["home"].to_numpy()
    copies, guest_copies = listed["copies"].to_numpy(), visiting["guest_copies"].to_numpy()
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    left, right = [], []
    coded, within = quantizer.decode(cell, codes), (reach + errors) ** 2 + 1e-9
    for part in np.array_split(np.arange(len(points)), len(points) * rows.size // PAIRED + 1):
        near = squared_distances(points[part] / points_sizes[part, None], coded) <= within
        # Within its own list, a vector is compared with those after it.
        near &= (ids > guests[part, None]) | (home[part, None] != cell)
        i, at = np.nonzero(near)
        i = part[i]
        linked = (rows[at] * points[i]).sum(axis=1) / (sizes[at] * points_sizes[i]) >= cosine
        left.append(i[linked])
        right.append(at[linked])
    a, b = np.concatenate(left), np.concatenate(right)
    nodes, place = np.unique(np.concatenate([guests[a], ids[b]]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    links = np.bincount(x, copies[b], len(nodes)) + np.bincount(y, guest_copies[a], len(nodes))
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            break
    return pa.table({"vec_id": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by
    links) and ``kept``, true for one vector of each component.
    """
    spark = vectors.sparkSession
    found = vectors.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("embedding"))
    distinct = checkpoint(found.dropna().groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    rows = distinct.count()
    links = spark.createDataFrame([], "vec_id long, links long, root long")
    if rows:
        shared = spark.sparkContext.broadcast(fit(distinct, rows))
        reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6

        def encode(batches):
            for batch in batches:
                points = unit(matrix(batch.column("embedding")))
                cells, codes, errors = shared.value.encode(points)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells, pa.int64()), pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(errors), pa.array(shared.value.cells_within(points, cells, reach), pa.list_(pa.int64()))],
                    [*batch.schema.names, "home", "codes", "error", "visits"])

        kind = distinct.schema["embedding"].dataType.simpleString()
        encoded = checkpoint(distinct.repartition("vec_id").mapInArrow(
            encode, f"embedding {kind}, vec_id long, copies long, home long, codes binary, error double, visits array<long>"))
        # At most 1024 cells. Full lists and their visitors are split into blocks that meet in pairs.
        listed = encoded.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("lists"))
        visited = (encoded.select(F.explode("visits").alias("cell")).groupBy("cell")
                   .agg(F.ceil(F.count("*") / BLOCK).alias("guests")))
        blocks = F.broadcast(listed.join(visited, "cell"))
        part = F.xxhash64("vec_id")
        lists = (encoded.withColumn("cell", F.col("home")).join(blocks, "cell")
                 .withColumn("list", F.pmod(part, "lists")).withColumn("guest", F.explode(F.sequence(F.lit(0), F.col("guests") - 1)))
                 .select("cell", "list", "guest", "vec_id", "embedding", "copies", "codes", "error"))
        guests = (encoded.withColumn("cell", F.explode("visits")).join(blocks, "cell")
                  .withColumn("guest", F.pmod(part, "guests")).withColumn("list", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)))
                  .select("cell", "list", "guest", "vec_id", "embedding", "copies", "home")
                  # New names for all columns let Spark tell the two sides apart.
                  .toDF("guest_cell", "guest_list", "guest_part", "guest_id", "point", "guest_copies", "home"))

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "links", "root")})
            return compare(left, right, shared.value, cosine)

        links = checkpoint(lists.groupBy("cell", "list", "guest").cogroup(guests.groupBy("guest_cell", "guest_list", "guest_part"))
                           .applyInArrow(meet, "vec_id long, links long, root long"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    grouped = (distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
               .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    joined = found.join(grouped, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
