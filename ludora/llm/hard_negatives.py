"""Mines hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Vectors are indexed in a tree of hyperplanes. A node has several split points,
each row belongs to the closest one, and the node stores how near and how far
the rows of every subtree lie from every split point. Scores that an anchor
still looks for put the wanted rows into a ring around it. A subtree is passed
over when, seen from any split point, its range doesn't meet that ring; leaves
are scored exactly.

The top node is shared: it deals rows to parts of bounded size, and anchors only
to the parts of subtrees that they can't pass over. Each part is a tree of its
own, searched by all anchors that come to it, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludora.operators.common import materialize

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80
SPLIT_POINTS = 16
# Rows that the split points of the top node are chosen from.
SAMPLE_ROWS = 1024
PART_ROWS = 100_000
LEAF_ROWS = 512
_BLOCK_ROWS = 4096
# Distances are square roots, so ranges are compared with this much to spare.
_SLACK = 1e-6


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; missing components at the end are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def split_points(points: np.ndarray, count: int = SPLIT_POINTS) -> np.ndarray:
    """Up to ``count`` different rows of ``points``, each as far as possible from those before it."""
    chosen = points[:1]
    nearest = _distances(points, chosen)[:, 0]
    while len(chosen) < min(count, len(points)) and nearest.max() > _SLACK:
        chosen = np.vstack((chosen, points[nearest.argmax()]))
        nearest = np.minimum(nearest, _distances(points, chosen[-1:])[:, 0])
    return chosen


class Split:
    """Split points with the range of distances, and of squared lengths, that each subtree's rows have."""

    def __init__(self, centres: np.ndarray, near: np.ndarray, far: np.ndarray, short: np.ndarray, long: np.ndarray):
        self.centres, self.near, self.far, self.short, self.long = centres, near, far, short, long

    def open_subtrees(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which subtrees (columns) may hold a row whose score with an anchor lies between ``least`` and ``most``."""
        square = (anchors * anchors).sum(axis=1)[:, None]
        inner = np.sqrt(np.maximum(square + self.short - 2 * most[:, None], 0))
        outer = np.sqrt(np.maximum(square + self.long - 2 * least[:, None], 0))
        away = _distances(anchors, self.centres)
        is_open = np.ones(inner.shape, dtype=bool)
        for near, far, d in zip(self.near, self.far, away.T[:, :, None], strict=True):
            is_open &= (np.maximum(d - outer, inner - d) <= far + _SLACK) & (d + outer >= near - _SLACK)
        return is_open


class Search:
    """The best rows found so far for a block of anchors, in one or more score windows each."""

    def __init__(self, ids, labels, points, floors, ceilings, same: bool, keep: int):
        self.ids, self.labels, self.points, self.same, self.keep = ids, labels, points, same, keep
        self.floors, self.ceilings = floors, ceilings
        self.scores = np.full((*floors.shape, keep), -np.inf)
        self.found = np.zeros(self.scores.shape, dtype=np.int64)

    def bounds(self, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that could still enter any window of these anchors."""
        least = np.maximum(self.floors[who] / 100, self.scores[who, :, -1])
        return least.min(axis=1), self.ceilings[who].max(axis=1)

    def score(self, who: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        scores = self.points[who] @ points.T
        fits = ((self.labels[who, None] == labels) == self.same) & (self.ids[who, None] != ids)
        for w in range(self.floors.shape[1]):
            floor, ceiling = self.floors[who, w, None], self.ceilings[who, w, None]
            held = self.scores[who, w, -1:]
            rows, columns = np.nonzero(fits & (100 * scores >= floor) & (scores <= ceiling) & (scores >= held))
            if len(rows):
                self._merge(w, who[rows], scores[rows, columns], ids[columns])

    def _merge(self, w: int, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the highest scores of each anchor, of equal ones those with the smaller ids."""
        again = np.unique(who)
        who = np.concatenate((who, np.repeat(again, self.keep)))
        scores = np.concatenate((scores, self.scores[again, w].ravel()))
        ids = np.concatenate((ids, self.found[again, w].ravel()))
        order = np.lexsort((ids, -scores, who))
        who, scores, ids = who[order], scores[order], ids[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        first = place < self.keep
        self.scores[who[first], w, place[first]] = scores[first]
        self.found[who[first], w, place[first]] = ids[first]


class HyperplaneTree:
    """The rows of one part."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple[Split, list] | np.ndarray:
        if len(rows) <= LEAF_ROWS:
            return rows
        centres = split_points(self.points[rows[:: max(1, len(rows) // SAMPLE_ROWS)]])
        if len(centres) == 1:  # copies of one vector can't be told apart
            return rows
        points = self.points[rows]
        away, squares = _distances(points, centres), (points * points).sum(axis=1)
        home = away.argmin(axis=1)
        members = [home == c for c in range(len(centres))]
        near, far = (np.stack([f(away[m], axis=0) for m in members], axis=1) for f in (np.min, np.max))
        short, long = (np.array([f(squares[m]) for m in members]) for f in (np.min, np.max))
        return Split(centres, near, far, short, long), [self._node(rows[m]) for m in members]

    def search(self, search: Search, node=None, who: np.ndarray | None = None) -> None:
        if who is None:
            node, who = self.root, np.arange(len(search.ids))
        if isinstance(node, np.ndarray):
            for i in range(0, len(node), _BLOCK_ROWS):
                rows = node[i : i + _BLOCK_ROWS]
                search.score(who, self.ids[rows], self.labels[rows], self.points[rows])
            return
        split, subtrees = node
        for c, subtree in enumerate(subtrees):
            # Asked anew for each subtree, since the rows found before it narrow the ring.
            some = who[split.open_subtrees(search.points[who], *search.bounds(who))[:, c]]
            if len(some):
                self.search(search, subtree, some)


class VectorIndex:
    """Vectors dealt to parts by the top node of the tree. ``rows`` has vec_id, label and point."""

    def __init__(self, rows: DataFrame):
        self.width = rows.agg(F.max(F.size("point"))).first()[0] or 0
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        self.empty = not sample.num_rows
        if self.empty:
            return
        width, centres = self.width, split_points(_matrix(sample["point"], self.width))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _matrix(batch["point"], width)
                away = _distances(points, centres)
                flat = pa.array(away.ravel())
                columns = {
                    "subtree": pa.array(away.argmin(axis=1)),
                    "away": pa.FixedSizeListArray.from_arrays(flat, len(centres)).cast(pa.list_(pa.float64())),
                    "square": pa.array((points * points).sum(axis=1)),
                }
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])

        schema = "vec_id bigint, label bigint, point array<double>, subtree bigint, away array<double>, square double"
        dealt = materialize(rows.select("vec_id", "label", "point").mapInArrow(assign, schema), "vectors")
        ranges = [f(F.col("away")[i]) for f in (F.min, F.max) for i in range(len(centres))]
        known = dealt.groupBy("subtree").agg(F.min("square"), F.max("square"), F.count("*"), *ranges).collect()
        table = np.array([list(r) for r in sorted(known)], dtype=float)
        self.subtrees = table[:, 0].astype(int)
        near, far = table[:, 4 : 4 + len(centres)].T, table[:, 4 + len(centres) :].T
        self.top = Split(centres, near, far, table[:, 1], table[:, 2])
        self.parts = 1 + table[:, 3].astype(int) // PART_ROWS
        self.first = np.cumsum(self.parts) - self.parts
        starts = F.create_map(*[F.lit(int(x)) for pair in zip(self.subtrees, self.first, strict=True) for x in pair])
        counts = F.create_map(*[F.lit(int(x)) for pair in zip(self.subtrees, self.parts, strict=True) for x in pair])
        part = starts[F.col("subtree")] + F.pmod(F.xxhash64("vec_id"), counts[F.col("subtree")])
        self.rows = dealt.select(part.cast("bigint").alias("part"), "vec_id", "label", "point")

    def best(self, anchors: DataFrame, same: bool, keep: int) -> DataFrame:
        """(vec_id, window, found_id, score, rank): for each anchor and window the ``keep`` rows of highest score.

        ``anchors`` has vec_id, label and point, and for its windows ``floors``,
        in hundredths, and ``ceilings``. Only rows of the same label count, or
        only those of others. Of equal scores the smaller id comes first.
        """
        width, top, first, parts = self.width, self.top, self.first, self.parts
        names = ["part", "vec_id", "label", "point", "floors", "ceilings"]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                floors, ceilings = (np.array(batch[c].to_pylist()) for c in ("floors", "ceilings"))
                if not len(floors):
                    continue
                least, most = floors.min(axis=1) / 100, ceilings.max(axis=1)
                who, subtree = np.nonzero(top.open_subtrees(_matrix(batch["point"], width), least, most))
                copies = parts[subtree]
                part = np.repeat(first[subtree] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
                rows = batch.take(pa.array(np.repeat(who, copies)))
                yield pa.RecordBatch.from_arrays([pa.array(part), *(rows[c] for c in names[1:])], names)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, held, tree = None, [], None
            for batch in batches:
                key = 2 * batch["part"].to_numpy() + batch["floors"].is_valid().to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if a == b:
                        continue
                    rows = batch.slice(a, b - a)
                    if key[a] // 2 != part:
                        part, held, tree = key[a] // 2, [], None
                    columns = [rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["point"], width)]
                    if key[a] % 2 == 0:
                        held.append(columns)
                        continue
                    if tree is None:
                        tree, held = HyperplaneTree(*map(np.concatenate, zip(*held, strict=True))), []
                    windows = [np.array(rows[c].to_pylist()) for c in ("floors", "ceilings")]
                    search = Search(*columns, *windows, same, keep)
                    tree.search(search)
                    who, window, place = np.nonzero(search.scores > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(columns[0][who]),
                            pa.array(window),
                            pa.array(search.found[who, window, place]),
                            pa.array(search.scores[who, window, place].astype(np.int64)),
                        ],
                        ["vec_id", "window", "found_id", "score"],
                    )

        windows = "floors array<double>, ceilings array<double>"
        schema = f"part bigint, vec_id bigint, label bigint, point array<double>, {windows}"
        routed = anchors.select(names[1:]).mapInArrow(route, schema)
        nothing = [F.lit(None).cast("array<double>").alias(c) for c in names[4:]]
        together = self.rows.select("*", *nothing).union(routed).repartition("part")
        ordered = together.sortWithinPartitions("part", F.col("floors").isNotNull())
        found = ordered.mapInArrow(answer, "vec_id bigint, window bigint, found_id bigint, score bigint")
        order = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label. Components are multiplied by
    ``scale`` and rounded down, so scores (inner products) are whole numbers,
    exact up to 2**53. An anchor's positives are the rows of its label with the
    highest scores. For each of them, the negatives are the rows of other labels
    with the highest scores from ``least_percent`` of the positive's score up to
    that score. Of equal scores the smaller vec_id comes first.

    Rows without id, label or vector and those with a null or infinite component
    take no part. Of several rows with one id the smallest counts, short vectors
    go on with zeros, and other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = usable.select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), point.alias("point")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    index = VectorIndex(rows)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if index.empty:
        return vectors.sparkSession.createDataFrame([], schema)
    anchors = rows.where(is_anchor)
    anywhere = [F.array(F.lit(x)).alias(c) for c, x in (("floors", float("-inf")), ("ceilings", float("inf")))]
    near = materialize(index.best(anchors.select("*", *anywhere), same=True, keep=positives), "positives")
    # Anchors with fewer positives have windows at the end that no score fits.
    scores = F.array_sort(F.collect_list(F.struct("rank", F.col("score").cast("double").alias("score"))))["score"]
    missing = F.array_repeat(F.lit(float("-inf")), F.lit(positives) - F.size("scores"))
    windows = near.groupBy("vec_id").agg(scores.alias("scores")).select(
        "vec_id",
        F.concat(F.transform("scores", lambda s: s * least_percent), F.transform(missing, lambda s: -s)).alias("floors"),
        F.concat("scores", missing).alias("ceilings"),
    )
    hard = index.best(anchors.join(windows, "vec_id"), same=False, keep=negatives)
    pairs = near.select("vec_id", (F.col("rank") - 1).cast("bigint").alias("window"), "found_id", "score")
    return hard.toDF("vec_id", "window", "negative_id", "negative_score", "rank").join(pairs, ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"),
        F.col("found_id").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("score").alias("positive_score"),
        "negative_score",
    )
