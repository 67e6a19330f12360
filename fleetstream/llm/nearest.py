"""Nearest vectors by inner product, with collision-counting hashing.

Every vector is projected on random lines. A query opens a window around its own projection on every
line and widens all windows step by step, which acts like hashing anew with wider buckets. Vectors
that lie in the windows of enough lines are compared, and the best of them once more exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines, and how many of a vector's projections must collide with the query's.
LINES, COLLISIONS = 24, 18
#: Each widening multiplies the windows by this. It ends when the vectors to compare exceed both
#: figures: a number for each neighbour wanted, and a share of the block's vectors.
WIDENING, PER_NEIGHBOUR, SHARE = 1.15, 20, 0.5
#: A block's vectors are searched in parts, each with lengths down to this share of its longest, as
#: only vectors of similar length tell angles apart. The last of so many parts holds all shorter ones.
PART_LENGTHS, PARTS = 0.6, 8
#: The last place on a line.
GRID = 65_535
#: Vectors and queries that one task holds at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 25_000, 2_000


class ProjectedVectors:
    """The projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        norms = (vectors**2).sum(axis=1)
        self.longest = np.sqrt(norms.max())
        self.rounded = (vectors / self.longest).astype(np.float32)
        # A further coordinate gives all vectors the same length: nearest is then largest product.
        level = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.lines = np.random.default_rng(7).normal(size=(level.shape[1], LINES))
        projected = (level @ self.lines).T
        # Projections are kept as places 1 to GRID - 1 on the lines, which compare much faster.
        self.start, self.scale = projected.min(), (GRID - 2) / max(np.ptp(projected), 1e-300)
        self.places = self._place(projected).astype(np.uint16)
        self.width, self.steps = max(0.6 * projected.std() * self.scale, 1), 0
        # Scratch memory that all queries use.
        self.shifted, self.inside, self.rows = np.empty_like(self.places), np.empty(self.places.shape, bool), np.empty_like(self.rounded)

    def _place(self, projected: np.ndarray) -> np.ndarray:
        return 1 + (projected - self.start) * self.scale

    def _colliding(self, middle: np.ndarray, steps: int) -> np.ndarray:
        """Whether each vector lies in enough windows, once these are widened so many times."""
        width = self.width * WIDENING**steps
        low, high = (np.clip(middle + w, 0, GRID).astype(np.uint16)[:, None] for w in (-width, width))
        np.subtract(self.places, low, out=self.shifted)  # places below the window wrap round to above it
        np.less_equal(self.shifted, high - low, out=self.inside)
        return np.add.reduce(self.inside.view(np.uint8), axis=0, dtype=np.uint8) >= COLLISIONS

    def near(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with the query on enough lines, once there are enough of them."""
        n = len(self.vectors)
        enough = min(n, max(PER_NEIGHBOUR * wanted, int(SHARE * n)))
        middle = self._place((query * (self.longest / np.linalg.norm(query))) @ self.lines[:-1])
        # Wider windows hold more, so the search for the least widening may begin at the last query's.
        found = self._colliding(middle, self.steps)
        while np.count_nonzero(found) < enough:
            self.steps += 1
            found = self._colliding(middle, self.steps)
            if np.count_nonzero(found) >= enough:
                return np.flatnonzero(found)
        while self.steps and np.count_nonzero(fewer := self._colliding(middle, self.steps - 1)) >= enough:
            self.steps, found = self.steps - 1, fewer
        return np.flatnonzero(found)

    def best(self, near: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of the vectors `near` that can be among the k with the largest products, and the products.

        Single precision tells which these are, with room for its rounding; products are in double.
        """
        if len(near) > k:
            rows = np.take(self.rounded, near, axis=0, out=self.rows[: len(near)], mode="clip")
            rough = rows @ (query / np.linalg.norm(query)).astype(np.float32)
            room = 4 * len(query) * np.finfo(np.float32).eps
            near = near[rough >= np.partition(rough, -k)[-k] - room]
        return near, np.einsum("ij,j->i", self.vectors[near], query)


def _search(k: int):
    def search(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        is_query = group["query"].to_numpy().astype(bool)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if is_query.any() and not is_query.all():
            stored, stored_ids = vectors[~is_query], ids[~is_query]
            lengths = np.linalg.norm(stored, axis=1)
            part = np.minimum(np.log(lengths / lengths.max()) / np.log(PART_LENGTHS), PARTS - 1).astype(int)
            blocks = [(ProjectedVectors(stored[part == n]), stored_ids[part == n]) for n in np.unique(part)]
            for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
                found, scores = stored_ids[:0], np.zeros(0)
                for block, block_ids in blocks:  # longest first; shorter ones may not reach the kth score
                    if len(found) == k and block.longest * np.linalg.norm(query) < scores[-1]:
                        break
                    near = block.near(query, k + int((block_ids == query_id).sum()))
                    near = near[block_ids[near] != query_id]
                    near, products = block.best(near, query, k)
                    found, scores = np.concatenate([found, block_ids[near]]), np.concatenate([scores, products])
                    best = np.lexsort((found, -scores))[:k]
                    found, scores = found[best], scores[best]
                out.append((np.full(len(found), query_id), found, scores))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank (from 1), vec_id and score.

    `vectors` has vec_id and embedding; `is_query` is a condition on vec_id. The score is the inner
    product in double precision; ties go to the smaller vec_id. All vectors are searched: blocks of
    them meet blocks of queries in tasks of bounded size, and each query's best are merged.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those
    without an id or of another length than most. A repeated vec_id is searched row by row; a query
    never finds rows of its own id, and its result is given once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.count(F.when(F.expr(is_query), 1)).alias("queries"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    length, n, queries = most or (0, 0, 0)
    usable = usable.where(F.size("embedding") == length)
    rows, columns = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-queries // BLOCK_QUERIES))
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    cell = lambda row, column: (row * columns + column).alias("cell")
    stored = usable.select("vec_id", "embedding", part(rows).alias("row"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    asked = usable.where(is_query).dropDuplicates(["vec_id"]).select("vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"), part(columns).alias("column"))
    placed = lambda df, query: df.select(cell(F.col("row"), F.col("column")), "vec_id", "embedding", F.lit(query).alias("query"))
    found = placed(stored, False).unionByName(placed(asked, True)).groupBy("cell").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
