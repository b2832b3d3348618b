"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the two nearest codes name
one of codes * codes cells. A vector close to another lies in the same cell or in
one almost as near. The multi-sequence traversal visits cells in order of their
distance until links at the threshold would be found as often as asked, and what
shares a cell is compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.llm.components import connected_components
from shop_analytics.sources.storage import run_dir

LEAST_COSINE = 0.98
TARGET_RECALL = 0.999
#: Vectors that codebooks are fitted to at most; every vector is indexed.
SAMPLE_VECTORS = 20_000
#: Vectors that one cell holds on average, which sets the number of codes.
CELL_VECTORS = 40
#: Distances computed at a time.
DISTANCES_AT_ONCE = 1 << 22
#: Tasks over which the rows of a full cell are spread while its size is looked up.
SALTS = 16
#: Vectors on either side of one comparison task; fuller cells take several.
BLOCK_VECTORS = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_codes(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """``count`` means of ``points`` by Lloyd's iterations from random points."""
    codes = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(12):
        nearest = _nearest(points, codes)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(codes))
        codes = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], codes)
    return codes


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1)


def _nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    step = max(1, DISTANCES_AT_ONCE // len(codes))
    return np.concatenate([_distances(points[i : i + step], codes).argmin(1) for i in range(0, len(points), step)])


@dataclass
class MultiIndex:
    """Codebooks of both halves and how much farther than the nearest a visited cell may be."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.halves[0].shape[1]
        return _distances(units[:, :middle], self.halves[0]), _distances(units[:, middle:], self.halves[1])

    def visits(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells in ascending order of a vector's distance to them, the nearest one first."""
        rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
        heap, found = [(first[rows[0]] + second[columns[0]], 0, 0)], []
        limit = heap[0][0] + self.reach
        while heap:
            distance, i, j = heapq.heappop(heap)
            if distance > limit:
                break
            found.append(int(rows[i]) * len(columns) + int(columns[j]))
            if j + 1 < len(columns):
                heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        return found


def fit_index(sample: np.ndarray, count: int, least_cosine: float, target_recall: float) -> MultiIndex:
    """Codebooks for ``count`` vectors, and the reach that finds links at ``least_cosine``.

    The reach comes from copies of the sample turned away by the widest angle of a
    link: it covers the cells that hold ``target_recall`` of them.
    """
    random, units = np.random.default_rng(5), _unit(sample)
    codes = max(1, int(np.sqrt(count / CELL_VECTORS)))
    middle = units.shape[1] // 2
    index = MultiIndex((fit_codes(units[:, :middle], codes, random), fit_codes(units[:, middle:], codes, random)))
    aside = random.normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    norms = np.linalg.norm(aside, axis=1, keepdims=True)
    turned = least_cosine * units + np.sqrt(1 - least_cosine**2) * aside / np.maximum(norms, 1e-300)
    excess = np.zeros(len(units))
    for half, codes in zip((slice(middle), slice(middle, None)), index.halves, strict=True):
        own, reached = (codes[_nearest(vectors[:, half], codes)] for vectors in (units, turned))
        excess += ((units[:, half] - reached) ** 2).sum(1) - ((units[:, half] - own) ** 2).sum(1)
    index.reach = float(np.quantile(excess, target_recall)) + 1e-9
    return index


def _components_of(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest linked row per component, for each row and column of a link matrix."""
    none = len(links)
    rows, columns = np.arange(none), np.full(links.shape[1], none)
    while True:
        columns = np.where(links, rows[:, None], none).min(0, initial=none)
        new = np.minimum(rows, np.where(links, columns, none).min(1, initial=none))
        if (new == rows).all():
            return rows, columns
        rows = new


def _compare(group: pa.Table, least_cosine: float) -> pa.Table:
    """Links between the visitors and the members of one cell, each counted once.

    Gives each vector's number of links as (a, null, n) and as few links (a, b, null)
    as connect what is linked.
    """
    visitor = group.column("visitor").to_numpy()
    ids, cells, weights = (group.column(c).to_numpy() for c in ("class_id", "home", "weight"))
    vectors = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(len(ids), -1)
    units = _unit(vectors)
    v, m = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    links = units[v] @ units[m].T >= least_cosine
    # Two vectors of the same cell meet twice, one way in each order.
    links &= (cells[v][:, None] != cells[m]) | (ids[v][:, None] < ids[m])
    v, m, links = v[links.any(1)], m[links.any(0)], links[links.any(1)][:, links.any(0)]
    rows, columns = _components_of(links)
    a = np.concatenate([ids[v], ids[m]])
    n = np.concatenate([links @ weights[m], weights[v] @ links]).astype(np.int64)
    b = ids[v][np.concatenate([rows, columns])] if len(v) else a
    nothing = pa.nulls(len(a), pa.int64())
    counts = pa.table({"a": pa.array(a, pa.int64()), "b": nothing, "n": pa.array(n, pa.int64())})
    joined = pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": nothing})
    return pa.concat_tables([counts, joined])


def _classes(vectors: DataFrame, path: str) -> DataFrame:
    """Equal vectors of a label as one row each: class_id, label, vector (doubles), weight, first_id."""
    grouped = vectors.groupBy("label", "vector").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
    grouped.withColumn("class_id", F.monotonically_increasing_id()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _cell_rows(classes: DataFrame, index) -> DataFrame:
    """Each class as a member of its cell, and as a visitor there and in farther cells.

    Only cells above the own one are visited, so two classes of different cells
    meet once: where the one of the lower cell visits the other.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, DISTANCES_AT_ONCE // max(map(len, index.value.halves)))
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            data = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(batch.num_rows, -1)
            found = [index.value.visits(a, b) for a, b in zip(*index.value.distances(_unit(data)), strict=True)]
            rows = [(i, cells[0], c, visits) for i, cells in enumerate(found)
                    for c, visits in [(cells[0], False), *((c, True) for c in cells if c >= cells[0])]]
            at, home, cell, visitor = map(np.array, zip(*rows, strict=True))
            kept = batch.select(["label", "class_id", "weight", "vector"]).take(pa.array(at))
            yield pa.record_batch([*kept.columns, home, cell, visitor], [*kept.schema.names, "home", "cell", "visitor"])

    schema = "label long, class_id long, weight long, vector binary, home long, cell long, visitor boolean"
    return classes.select("label", "class_id", "weight", "vector").mapInArrow(place, schema)


def _meetings(rows: DataFrame) -> DataFrame:
    """Deals the rows of each cell to tasks of bounded size in which all of them meet."""
    cells = rows.groupBy("label", "cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK_VECTORS).alias("member_blocks"),
        F.ceil(F.count_if("visitor") / BLOCK_VECTORS).alias("visitor_blocks"),
    )
    # A full cell's rows are spread, and its size is repeated for each part of them.
    cells = cells.where("member_blocks > 0 AND visitor_blocks > 0")
    cells = cells.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("class_id", "home"), F.lit(SALTS)))
    rows = rows.join(cells, ["label", "cell", "salt"]).drop("salt")
    own = lambda blocks: F.array(F.pmod(F.xxhash64("class_id"), F.col(blocks)))
    every = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    member_block = F.when(F.col("visitor"), every("member_blocks")).otherwise(own("member_blocks"))
    visitor_block = F.when(F.col("visitor"), own("visitor_blocks")).otherwise(every("visitor_blocks"))
    rows = rows.withColumn("member_block", F.explode(member_block)).withColumn("visitor_block", F.explode(visitor_block))
    return rows.drop("member_blocks", "visitor_blocks")


def link_embeddings(
    embeddings: DataFrame, least_cosine: float = LEAST_COSINE, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``least_cosine``.

    Takes ``embeddings`` (vec_id, embedding, label) and returns a row per row:
    vec_id, n_links (other vectors linked directly) and component_id (the smallest
    vec_id that links reach, itself included). A vector links with nothing if it or
    its label is null, if it is zero or empty, or if a component is null or not
    finite; only vectors of the same length are compared. Equal vectors are compared
    once. Other columns are ignored, and an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    path = run_dir(spark, "embedding-links")
    schema = "vec_id long, label long, size int, vector binary"

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for values, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist(), strict=True):
                vector = np.array(values if values and None not in values else [np.nan], float)
                sound = label is not None and np.isfinite(vector).all() and 0 < np.linalg.norm(vector) < np.inf
                vectors.append((vector + 0.0).tobytes() if sound else None)  # one form of zero
            sizes = pa.array([len(v or b"") // 8 for v in vectors], pa.int32())
            columns = [batch.column("vec_id"), batch.column("label"), sizes, pa.array(vectors, pa.binary())]
            yield pa.record_batch(columns, ["vec_id", "label", "size", "vector"])

    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long")
    )
    rows.mapInArrow(check, schema).write.parquet(f"{path}/vectors")
    checked = spark.read.schema(schema).parquet(f"{path}/vectors")
    sound = checked.where("vector IS NOT NULL")

    results = [checked.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))]
    for (size,) in sound.select("size").distinct().sort("size").collect():  # vector lengths, nearly always one
        vectors = sound.where(F.col("size") == size)
        classes = _classes(vectors, f"{path}/classes-{size}")
        count = classes.count()
        sample = classes.orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").collect()
        data = np.frombuffer(b"".join(bytes(r[0]) for r in sample)).reshape(len(sample), size)
        index = spark.sparkContext.broadcast(fit_index(data, count, least_cosine, target_recall))
        _cell_rows(classes, index).write.parquet(f"{path}/cells-{size}")
        meetings = _meetings(spark.read.parquet(f"{path}/cells-{size}"))
        compared = meetings.groupBy("label", "cell", "member_block", "visitor_block").applyInArrow(
            lambda group: _compare(group, least_cosine), "a long, b long, n long"
        )
        compared.write.parquet(f"{path}/links-{size}")
        links = spark.read.schema("a long, b long, n long").parquet(f"{path}/links-{size}")

        linked = links.where("n IS NOT NULL").groupBy("a").agg(F.sum("n").alias("n"))
        components = connected_components(links.where("b IS NOT NULL").select("a", "b"))
        rooted = classes.join(components, F.col("class_id") == F.col("node"), "left")
        rooted = rooted.withColumn("root", F.coalesce("component", "class_id"))
        roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        known = rooted.join(roots, "root").join(linked, F.col("class_id") == F.col("a"), "left")
        n_links = (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")
        known = known.select("label", "vector", n_links, "component_id")
        results.append(vectors.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
