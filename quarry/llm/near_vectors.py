"""Near-duplicate vectors: spherical k-means cells and blocked cosine products of cells that may hold neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from quarry.llm.components import connected_components
from quarry.sources.tables import fresh_dir, table_path, write_table

MIN_COSINE = 0.9
#: The cells are fitted on at most this many vectors; every vector is assigned to them.
SAMPLE = 20_000
#: Vectors per cell aimed at, the most cells for one number of components, and rounds of fitting.
CELL_VECTORS, MAX_CELLS, ROUNDS = 1_000, 4_096, 8
#: Vectors, and components of them all, that a part holds. A task holds two parts, and reads each other part once
#: for the one it stays with, so larger parts mean less reading.
PART_VECTORS, PART_VALUES = 16_384, 1 << 22
#: Smaller tables are cut into about this many parts, but none of fewer vectors than the second number.
PARTS, LEAST_VECTORS = 32, 1_024
#: Parts that a task compares one part with.
STEPS = 8
#: Vectors on both sides of one product; its result stays in the processor's cache.
TILE = 512, 2_048
SEED = 7
#: One component in so many enters the bound that comes before a full product, and a tile is multiplied
#: whole if the bound lets more than one pair in so many through.
PARTIAL, MANY = 2, 50


def usable_vectors(column: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per number of components: the vectors as they are, and their row numbers.

    Null, empty, zero and non-finite vectors are left out.
    """
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    starts, values = np.cumsum(sizes) - sizes, column.flatten().to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
        if usable.any():
            found[size] = vectors[usable], rows[usable]
    return found


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, in double precision."""
    units = vectors.astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)
    return units / np.sqrt(np.einsum("ij,ij->i", units, units))[:, None]


def fit_cells(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of a spherical k-means: each is the direction of the sum of its vectors."""
    rng = np.random.default_rng(SEED)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(ROUNDS if len(centres) > 1 else 0):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def sampled_centres(usable: DataFrame, total: int) -> dict[int, np.ndarray]:
    """Centres per number of components, fitted on up to ``SAMPLE`` different vectors chosen by hash."""
    hashed = usable.select(F.xxhash64("embedding").alias("hash"), "embedding")
    if total > 2 * SAMPLE:
        hashed = hashed.filter(F.pmod("hash", F.lit(total)) < 2 * SAMPLE)
    chosen = hashed.groupBy("hash").agg(F.first("embedding").alias("embedding")).orderBy("hash").limit(SAMPLE)
    sample = chosen.select("embedding").toArrow().column("embedding").combine_chunks()
    centres = {}
    for size, (vectors, _) in usable_vectors(sample).items():
        cells = total * len(vectors) // (len(sample) * CELL_VECTORS)
        centres[size] = fit_cells(directions(vectors), int(np.clip(cells, 1, min(MAX_CELLS, len(vectors)))))
    return centres


def assign_cells(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """``digest, vec_id, copies, vector, home`` of each distinct usable vector: its bytes and its nearest cell.

    Each number of components has cells of its own, and just one if it has no
    centres.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    given = ["digest", "vec_id", "copies"]

    def run(batches):
        for batch in batches:
            for size, (found, rows) in usable_vectors(batch.column("embedding")).items():
                centres = shared.value.get(size, np.zeros((1, size)))
                home = [(directions(part) @ centres.T).argmax(axis=1) for part in np.array_split(found, 1 + len(found) // 1024)]
                columns = [batch.column(name).take(pa.array(rows)) for name in given]
                columns += [pa.array([one.tobytes() for one in found], pa.binary()), pa.array(size * MAX_CELLS + np.concatenate(home), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*given, "vector", "home"])

    return vectors.select(*given, "embedding").mapInArrow(run, "digest binary, vec_id long, copies long, vector binary, home long")


class Part(NamedTuple):
    """Files with vectors of neighbouring cells, how many there are, and their first and last cell."""

    files: list[str]
    count: int
    first: int
    last: int


def list_parts(assigned: DataFrame, size: int) -> list[Part]:
    """The files of a table of vectors, small ones put together up to ``size`` vectors."""
    file = F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")
    files = assigned.select(file, "home").groupBy("file").agg(F.count("*").alias("count"), F.min("home").alias("first"), F.max("home").alias("last"))
    parts: list[Part] = []
    for name, count, first, last in sorted(files.collect(), key=lambda row: (row.first, row.last, row.file)):
        if parts and parts[-1].count + count <= size:
            before = parts.pop()
            parts.append(Part([*before.files, name], before.count + count, before.first, max(before.last, last)))
        else:
            parts.append(Part([name], count, first, last))
    return parts


class Vectors(NamedTuple):
    """Vectors with the same number of components: numbers, copies, nearest cells and directions."""

    node: np.ndarray
    copies: np.ndarray
    home: np.ndarray
    units: np.ndarray

    def only(self, rows: np.ndarray) -> Vectors:
        return self if rows.all() else Vectors(*(column[rows] for column in self))


def read_part(store: fs.FileSystem, root: str, part: Part, kind: str) -> dict[int, Vectors]:
    """The vectors of a part per number of components."""
    names = ["node", "copies", "home", "vector"]
    table = pa.concat_tables([pq.ParquetFile(store.open_input_file(f"{root}/{name}")).read(names) for name in part.files])
    node, copies, home = (np.asarray(table.column(name)) for name in names[:3])
    found = {}
    for size in np.unique(home // MAX_CELLS).tolist():
        rows = np.flatnonzero(home // MAX_CELLS == size)
        data = b"".join(table.column("vector").take(pa.array(rows)).to_pylist())
        units = directions(np.frombuffer(data, kind).reshape(-1, size))
        found[size] = Vectors(node[rows], copies[rows], home[rows] - size * MAX_CELLS, units)
    return found


def may_reach(vectors: Vectors, cells: np.ndarray, centres: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which vectors may have one within ``min_cosine`` whose nearest cell is among ``cells``.

    Two cells meet in the plane halfway between their centres. A neighbour in
    another cell lies beyond that plane, so the angle to the plane is no larger
    than the angle to the neighbour.
    """
    sine, found = np.sqrt(1 - max(min_cosine, 0) ** 2), np.zeros(len(vectors.node), bool)
    others = centres[cells]
    for home in np.unique(vectors.home):
        rows = np.flatnonzero(vectors.home == home)
        apart = np.linalg.norm(others - centres[home], axis=1)
        found[rows] = (vectors.units[rows] @ (centres[home] - others).T <= apart * sine + 1e-7).any(axis=1)
    return found


def near_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two lists of unit vectors that have a cosine of at least ``min_cosine``, a tile at a time.

    The first components of two vectors and the lengths of what remains of them
    bound their product from above. This costs a fraction of a full product in
    double precision and rules out nearly all pairs that aren't alike; only the
    others are multiplied in full.
    """
    first = max(1, left.shape[1] // PARTIAL)

    def shortened(units: np.ndarray) -> np.ndarray:
        head = units[:, :first]
        return np.column_stack((head, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", head, head))))).astype(np.float32)

    rows, columns, least = shortened(left), np.ascontiguousarray(shortened(right).T), np.float32(min_cosine - 1e-5)
    for top in range(0, len(left), TILE[0]):
        for side in range(0, len(right), TILE[1]):
            likely = rows[top : top + TILE[0]] @ columns[:, side : side + TILE[1]] >= least
            at = np.flatnonzero(likely)
            if not len(at):
                continue
            if len(at) > likely.size // MANY:
                at = np.flatnonzero(left[top : top + TILE[0]] @ right[side : side + TILE[1]].T >= min_cosine)
                x, y = np.divmod(at, likely.shape[1])
            else:
                x, y = np.divmod(at, likely.shape[1])
                near = np.einsum("ij,ij->i", left[top + x], right[side + y]) >= min_cosine
                x, y = x[near], y[near]
            yield top + x, side + y


def join_groups(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Put ``x`` and ``y`` into one group, pair by pair; ``group`` names the smallest member of each one's group."""
    while True:
        a, b = group[x], group[y]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def link_vectors(left: Vectors, right: Vectors | None, min_cosine: float) -> pa.RecordBatch:
    """Links between two lists of vectors, or within ``left``: per vector their number and one of its group here.

    Groups are joined here, so that two lists give one row per vector and not per pair.
    """
    both = left if right is None else Vectors(*(np.concatenate(columns) for columns in zip(left[:2], right[:2], strict=True)), None, None)
    links, group = np.zeros(len(both.node), np.int64), np.arange(len(both.node))
    for x, y in near_pairs(left.units, (right or left).units, min_cosine):
        if right is None:
            x, y = x[x < y], y[x < y]
        else:
            y = y + len(left.node)
        np.add.at(links, x, both.copies[y])
        np.add.at(links, y, both.copies[x])
        join_groups(group, x, y)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(both.node[linked]), pa.array(both.node[group[linked]]), pa.array(links[linked])], ["a", "b", "links"])


def compare_parts(
    spark: SparkSession, folder: str, parts: list[Part], kind: str, centres: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """``a, b, links``: for each vector (``node``), links found between two parts, and a member of its group there.

    Vectors lie in the shared folder once, and tasks read them from there, so
    none is sent to every cell that its neighbours may be in. Parts stand in a
    circle and each is compared with itself and the half that follows, so any
    two meet once and all have as much to do. Parts without a cell in reach
    aren't read.
    """
    shared = spark.sparkContext.broadcast((parts, centres))
    count = len(parts)
    turns = count // 2 // STEPS + 1

    def run(batches):
        parts, centres = shared.value
        store, root = fs.FileSystem.from_uri(folder)
        number, held = None, {}
        for batch in batches:
            for item in batch.column("id").to_pylist():
                if item // turns != number:
                    number = item // turns
                    held = read_part(store, root, parts[number], kind)
                start = item % turns * STEPS
                for step in range(start, min(start + STEPS, count // 2 + 1)):
                    if step == 0:
                        yield from (link_vectors(vectors, None, min_cosine) for vectors in held.values())
                    elif 2 * step < count or number < step:  # opposite parts would meet twice
                        yield from compare(held, parts[(number + step) % count], centres, store, root)

    def compare(held, part, centres, store, root):
        near = {}
        for size, vectors in held.items():
            own = centres.get(size, np.zeros((1, size)))
            cells = np.arange(max(part.first - size * MAX_CELLS, 0), min(part.last - size * MAX_CELLS + 1, len(own)))
            reaching = may_reach(vectors, cells, own, min_cosine)
            if reaching.any():
                near[size] = vectors.only(reaching), own
        others = read_part(store, root, part, kind) if near else {}
        for size in near.keys() & others.keys():
            left, own = near[size]
            right = others[size].only(may_reach(others[size], np.unique(left.home), own, min_cosine))
            yield link_vectors(left, right, min_cosine)

    items = count * turns
    return spark.range(0, items, 1, max(1, min(items, 10_000))).mapInArrow(run, "a long, b long, links long")


def group_near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors are linked from a cosine of ``min_cosine`` on, whatever their other
    columns. ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that one vector. Equal vectors are compared once and count
    as often as they occur. Null and zero vectors and those with a null or
    non-finite component have no links, and vectors are only linked to those
    with as many components. Vectors without an id, and different ones that
    share an id, are linked like any other; a group without any id has none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    given = rows.schema["embedding"].dataType
    single = isinstance(given, ArrayType) and isinstance(given.elementType, FloatType)
    rows = rows.withColumn("embedding", F.col("embedding").cast("array<float>" if single else "array<double>"))
    usable = rows.filter("embedding IS NOT NULL AND size(embedding) > 0")
    total, longest = usable.agg(F.approx_count_distinct(F.xxhash64("embedding")), F.max(F.size("embedding"))).first()
    centres = sampled_centres(usable, total)

    rows = rows.withColumn("digest", F.unhex(F.sha2(F.to_json("embedding"), 256)))
    distinct = rows.filter("embedding IS NOT NULL AND size(embedding) > 0").groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    size = max(1, min(PART_VECTORS, PART_VALUES // (longest or 1), max(total // PARTS, LEAST_VECTORS)))
    folder = fresh_dir(spark, "vector_cells")
    placed = assign_cells(distinct, centres).repartitionByRange(total // size + 1, "home", "digest")
    # Numbers given when the table is written tell vectors apart whatever their ids.
    assigned = write_table(placed.withColumn("node", F.monotonically_increasing_id()), folder)
    compared = compare_parts(spark, folder, list_parts(assigned, size), "<f4" if single else "<f8", centres, min_cosine)
    found = write_table(compared, fresh_dir(spark, "vector_links"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    linked = links.join(connected_components(found.select("a", "b")), "node")
    # Most vectors are alone; only the others are joined back.
    grouped = assigned.join(linked, "node", "left").filter("copies > 1 OR others > 0").select(
        "digest", "vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    per_digest = grouped.join(smallest, "group").select("digest", "n_links", "component_id", F.lit(True).alias("grouped"))
    return (
        rows.join(per_digest, "digest", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every row of ``embeddings``."""
    return group_near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
