"""Near-duplicate embeddings: all pairs over a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance. A cover tree groups vectors around centres at
radii that halve from level to level. Two nodes whose centres lie farther apart than the distance
and both radii hold no linked pair; two that lie close enough are linked as a whole, without
looking at their members; only the others are opened. Members that link as a whole are counted,
not paired, so a large group of near copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.storage import stored

PIVOTS = 256        # vectors sampled as centres of groups that one task could not hold
BLOCK = 4096        # vectors in one tree
RADII = tuple(2.0 ** -k for k in range(7))
CHUNK = 512         # centres whose distances are taken at a time
SLACK = 1e-9        # of distances, for rounding

_PLACED = "vec_id bigint, width int, core int, near array<int>, unit binary"
_TILED = "set string, side int, block int, vec_id bigint, unit binary"
_TREE = "set string, side int, block int, ids binary, units binary, levels array<binary>, radii array<binary>"
_FOUND = "a bigint, b bigint, n bigint"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = _arrow(schema)
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.types)], schema=kinds)


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, unit vectors in double precision) of the usable vectors, by number of components.

    Null and zero vectors, and those with a null or non-finite component, are left out.
    """
    widths = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
        largest = np.abs(rows).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        rows = rows[good] / largest[good, None]
        yield at[good], rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Tree:
    """Vectors in the order of a cover tree over them.

    A level is the list of places where its nodes begin; the first vector of a node is its centre,
    and stays a centre on all lower levels. ``radii`` are the exact distances that nodes reach.
    """

    def __init__(self, ids: np.ndarray, units: np.ndarray, levels: list[np.ndarray], radii: list[np.ndarray]):
        self.ids, self.units, self.levels, self.radii = ids, units, levels, radii

    @classmethod
    def build(cls, ids: np.ndarray, units: np.ndarray) -> Tree:
        nodes, levels, radii = [(np.arange(len(ids)), 2.0)], [], []
        for radius in RADII:
            parts = []
            for members, reach in nodes:
                if reach == 0:
                    parts.append((members, 0.0))
                    continue
                while len(members):
                    gap = _distance(np.einsum("ij,j->i", units[members], units[members[0]]))
                    gap[0] = 0
                    inside = gap <= radius
                    parts.append((members[inside], float(gap[inside].max())))
                    members = members[~inside]
            nodes = parts
            levels.append(np.cumsum([0, *(len(m) for m, _ in nodes)]))
            radii.append(np.array([r for _, r in nodes]))
        order = np.concatenate([m for m, _ in nodes])
        return cls(ids[order], units[order], levels, radii)

    def row(self) -> tuple:
        return (self.ids.tobytes(), self.units.tobytes(), [x.astype(np.int64).tobytes() for x in self.levels],
                [x.tobytes() for x in self.radii])

    @classmethod
    def read(cls, row: dict) -> Tree:
        ids = np.frombuffer(row["ids"], np.int64)
        return cls(ids, np.frombuffer(row["units"]).reshape(len(ids), -1),
                   [np.frombuffer(x, np.int64) for x in row["levels"]], [np.frombuffer(x) for x in row["radii"]])


def _product(lo_a, hi_a, lo_b, hi_b) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of [lo_a, hi_a) x [lo_b, hi_b), for each row of the bounds."""
    wide = hi_b - lo_b
    size = (hi_a - lo_a) * wide
    row = np.repeat(np.arange(len(size)), size)
    k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return lo_a[row] + k // wide[row], lo_b[row] + k % wide[row]


def linked_ranges(a: Tree, b: Tree, cosine: float) -> np.ndarray:
    """Rows (from, to, from, to): ranges of ``a`` and of ``b`` all of whose vectors are linked.

    Together the ranges hold every pair with at least this cosine once, and no other.
    """
    reach, found = float(_distance(np.float64(cosine))), []
    left, right = [], []
    for lo in range(0, len(a.radii[0]), CHUNK):
        centres = a.units[a.levels[0][lo:min(lo + CHUNK, len(a.radii[0]))]]
        gap = _distance(centres @ b.units[b.levels[0][:-1]].T)
        i, j = np.nonzero(gap <= reach + SLACK + a.radii[0][lo:lo + CHUNK, None] + b.radii[0])
        left.append(i + lo)
        right.append(j)
    i, j = np.concatenate(left), np.concatenate(right)
    for level in range(len(RADII)):
        begin_a, begin_b = a.levels[level], b.levels[level]
        spread = a.radii[level][i] + b.radii[level][j]
        alike = np.einsum("ij,ij->i", a.units[begin_a[i]], b.units[begin_b[j]])
        gap = _distance(alike)
        whole = np.where(spread == 0, alike >= cosine, gap + spread <= reach - SLACK)
        ranges = np.stack([begin_a[i], begin_a[i + 1], begin_b[j], begin_b[j + 1]], axis=1)
        found.append(ranges[whole])
        ranges = ranges[~whole & (spread > 0) & (gap - spread <= reach + SLACK)]
        if level + 1 < len(RADII):
            below_a, below_b = a.levels[level + 1], b.levels[level + 1]
            i, j = _product(np.searchsorted(below_a, ranges[:, 0]), np.searchsorted(below_a, ranges[:, 1]),
                            np.searchsorted(below_b, ranges[:, 2]), np.searchsorted(below_b, ranges[:, 3]))
    for k in range(0, len(ranges), CHUNK):  # nodes of the last level that are neither apart nor alike
        i, j = _product(*ranges[k:k + CHUNK].T)
        near = np.einsum("ij,ij->i", a.units[i], b.units[j]) >= cosine
        found.append(np.stack([i[near], i[near] + 1, j[near], j[near] + 1], axis=1))
    return np.concatenate(found)


def _degrees(begin: np.ndarray, end: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    steps = np.bincount(begin, others, size + 1) - np.bincount(end, others, size + 1)
    return np.rint(np.cumsum(steps)[:size]).astype(np.int64)


def _stars(tree: Tree, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pairs (first vector, other vector) of each range, once per range."""
    spans = np.unique(np.stack([begin, end], axis=1), axis=0)
    first, other = _product(spans[:, 0], spans[:, 0] + 1, spans[:, 0], spans[:, 1])
    return np.stack([tree.ids[first], tree.ids[other]], axis=1)


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Pairs that join the same vectors as ``pairs``, at most one for each vector."""
    ids, ends = np.unique(pairs, return_inverse=True)
    first, second = ends.reshape(-1, 2).T
    least = np.arange(len(ids))
    while True:
        low = np.minimum(least[first], least[second])
        new = least.copy()
        np.minimum.at(new, np.concatenate([first, second, least[first], least[second]]), np.tile(low, 4))
        new = new[new]
        if (new == least).all():
            break
        least = new
    joined = least != np.arange(len(ids))
    return np.stack([ids[least[joined]], ids[joined]], axis=1)


def compare(a: Tree, b: Tree, cosine: float) -> pa.Table:
    """Links between two trees, or within one: rows (a, null, links of a), and pairs (a, b, null)
    that join all linked vectors, if not by their own link."""
    ranges = linked_ranges(a, b, cosine)
    lo_a, hi_a, lo_b, hi_b = ranges.T
    counts = [(a.ids, _degrees(lo_a, hi_a, hi_b - lo_b, len(a.ids)) - (a is b))]
    if a is not b:
        counts.append((b.ids, _degrees(lo_b, hi_b, hi_a - lo_a, len(b.ids))))
    pairs = np.concatenate([np.stack([a.ids[lo_a], b.ids[lo_b]], axis=1), _stars(a, lo_a, hi_a), _stars(b, lo_b, hi_b)])
    pairs = _forest(pairs[pairs[:, 0] != pairs[:, 1]])
    ids, n = (np.concatenate(c) for c in zip(*counts))
    ids, n = ids[n > 0], n[n > 0]
    none = [None] * len(ids)
    return pa.table([pa.array(np.concatenate([ids, pairs[:, 0]])), pa.array(none + pairs[:, 1].tolist(), pa.int64()),
                     pa.array(n.tolist() + [None] * len(pairs), pa.int64())], names=["a", "b", "n"])


def _pivots(vectors: DataFrame, cosine: float) -> dict[int, np.ndarray]:
    """Centres by number of components: a bounded sample, thinned to over half the
    threshold's distance apart, so that a large group of near copies has one."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").collect()
    apart, out = float(_distance(np.float64(cosine))) / 2, {}
    for _, units in unit_vectors(pa.array([r[0] for r in rows], pa.list_(pa.float64()))):
        kept: list[np.ndarray] = []
        for u in units:
            if not kept or _distance(np.einsum("ij,j->i", np.array(kept), u)).min() > apart:
                kept.append(u)
        out[units.shape[1]] = np.array(kept)
    return out


def _place(vectors: DataFrame, cosine: float) -> DataFrame:
    """Each usable vector with its core, if it has one, and the other cores that it may link to.

    A core is all vectors within half the threshold's distance of a pivot, so its members are
    linked to each other.
    """
    pivots, reach = _pivots(vectors, cosine), float(_distance(np.float64(cosine)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for at, units in unit_vectors(batch.column(1)):
                width, centres = units.shape[1], pivots.get(units.shape[1], np.zeros((0, units.shape[1])))
                gap = np.hstack([_distance(units @ centres.T), np.full((len(units), 1), 9.0)])
                core = gap.argmin(axis=1)
                core[gap.min(axis=1) > reach / 2 - SLACK] = -1
                rows = []
                for k in range(len(units)):
                    near = [int(c) for c in np.flatnonzero(gap[k] <= 1.5 * reach + SLACK)
                            if c != core[k] and (core[k] < 0 or c < core[k])]
                    rows.append((int(ids[at[k]]), width, int(core[k]), near, units[k].tobytes()))
                yield from _rows(rows, _PLACED).to_batches()

    return vectors.where("vec_id is not null").mapInArrow(place, _PLACED)


def _tiles(placed: DataFrame) -> DataFrame:
    """Vectors by the set in which they are compared, dealt into blocks.

    The vectors outside all cores are compared among each other. Those near a core (side 1) are
    compared with its members (side 0).
    """
    own = F.struct(F.concat_ws("/", "width", "core").alias("set"), F.lit(0).alias("side"))
    near = F.transform("near", lambda c: F.struct(F.concat_ws("/", F.col("width"), c).alias("set"), F.lit(1).alias("side")))
    rows = placed.select("vec_id", "unit", F.explode(F.concat(F.array(own), near)).alias("s")).select("s.*", "vec_id", "unit")
    sizes = {(r["set"], r["side"]): r["count"] for r in rows.groupBy("set", "side").count().collect()}
    blocks = {k: -(-n // BLOCK) for k, n in sizes.items() if k[0].endswith("/-1") or (k[0], 1 - k[1]) in sizes}
    deal = rows.sparkSession.createDataFrame([(*k, n) for k, n in blocks.items()], "set string, side int, blocks int")
    return rows.join(F.broadcast(deal), ["set", "side"]).select(
        "set", "side", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "unit")


def tree_pairs(trees: DataFrame) -> DataFrame:
    """Each pair of trees to be compared once: columns of the first tree, then of the second (``other_``).

    Tasks read both sides from the stored trees. A shuffle would write every tree once for each
    tree it meets, which grows with the square of their number.
    """
    other = trees.select(*[F.col(c).alias(f"other_{c}") for c in trees.columns])
    alone = F.col("set").endswith("/-1")
    return trees.join(other.hint("shuffle_replicate_nl"), (F.col("set") == F.col("other_set")) & F.when(
        alone, F.col("block") <= F.col("other_block")).otherwise((F.col("side") == 0) & (F.col("other_side") == 1)))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link all rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (least vec_id reachable
    by links, itself included) and kept (it is its component's least). Vectors that are null, zero
    or hold null or non-finite components link with nothing, nor do vectors of different length or
    rows without vec_id, which have no component and are kept. Rows that repeat a vec_id share one
    node with the links of all of them. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    placed = stored(_place(vectors, cosine), "placed-vectors")
    tiles = _tiles(placed)

    def grow(tile: pa.Table) -> pa.Table:
        tree = Tree.build(np.asarray(tile["vec_id"]), np.stack([np.frombuffer(u.as_py()) for u in tile["unit"]]))
        return _rows([(*(tile[c][0].as_py() for c in ("set", "side", "block")), *tree.row())], _TREE)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                r = batch.slice(k, 1).to_pylist()[0]
                a = Tree.read(r)
                same = (r["side"], r["block"]) == (r["other_side"], r["other_block"])
                b = a if same else Tree.read({c: r[f"other_{c}"] for c in ("ids", "units", "levels", "radii")})
                yield from compare(a, b, cosine).to_batches()

    trees = stored(tiles.groupBy("set", "side", "block").applyInArrow(grow, _TREE), "cover-trees")
    found = stored(tree_pairs(trees).mapInArrow(meet, _FOUND), "vector-links")
    cores = placed.where("core >= 0").groupBy("width", "core").agg(
        F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("least"))
    inner = placed.where("core >= 0").select("vec_id", "width", "core").join(F.broadcast(cores), ["width", "core"])
    links = found.where("b is not null").select("a", "b").union(inner.select("vec_id", "least"))
    degrees = (found.where("b is null").select("a", "n").union(inner.select("vec_id", F.col("size") - 1))
               .groupBy("a").agg(F.sum("n").alias("n_links")))
    components = connected_components(links)
    named = vectors.select("vec_id").join(degrees, F.col("vec_id") == F.col("a"), "left").join(
        components, F.col("vec_id") == F.col("key"), "left")
    component = F.coalesce("component", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
