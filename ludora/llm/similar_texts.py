"""Groups of near-duplicate texts: documents whose sets of word shingles overlap by a given share.

Each shingle is hashed into one of many groups, and a document becomes the
point of its group counts. The sum of the smaller counts of two points bounds
how many shingles the documents share, and an R-tree over the points skips
whole boxes that can't reach the needed overlap. Pairs that remain are verified
on the shingles themselves.

Points are dealt to trees by signatures of their rarest hashes: two documents
at the threshold miss all common trees with a probability below 1e-9. Texts with
equal sets are one point. Groups that link in a star around one member are
joined first, then each point with the closest one outside its group. Only what
is still apart after that is compared in full, so a large group of near copies
isn't expanded into its pairs. Large trees are built in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludora.llm.words import Block, blocks, bound_arrow_batches, gram_hashes, mix, per_row
from ludora.operators.common import bounded_broadcast, materialize, without_leftovers

SHINGLE_WORDS = 5
PERCENT = 80
GROUPS = 128
BANDS, ROWS = 40, 4
STARS = 2
LEAF = 16
SLICE = 2048
MOST_COUNT = 65535
_KEPT_BYTES = 6

_MULTIPLIERS = np.random.default_rng(97).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text (A-Z in lower case), and their rows; a short text is one shingle."""
    low = block.lower()
    starts, ends, rows = low.spans()
    words = low.hashes(starts, ends)
    first, grams = gram_hashes(words, rows, size)
    found, places = [grams], [rows[first]]
    counts = per_row(rows, len(block))
    begin = np.cumsum(counts) - counts
    for n in range(1, size):
        at = np.flatnonzero(counts == n)
        whole = np.zeros(len(at), dtype=np.uint64)
        for k in range(n):
            whole = mix(whole + words[begin[at] + k])
        found.append(whole)
        places.append(at)
    hashes, rows = np.concatenate(found), np.concatenate(places)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _signatures(block: Block, size: int) -> list[pa.Array]:
    """n_shingles, set_key, bands, counts and packed shingles of each text."""
    hashes, rows = shingle_sets(block, size)
    n = per_row(rows, len(block))
    full = np.flatnonzero(n)
    begin = (np.cumsum(n) - n)[full]
    keys = np.zeros(len(block), dtype=np.uint64)
    bands = np.zeros((len(block), BANDS), dtype=np.uint64)
    if len(full):
        keys[full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5DEECE66D)), begin) + n[full].astype(np.uint64))
        for i, m in enumerate(_MULTIPLIERS):
            lowest = np.minimum.reduceat(hashes * m, begin)
            bands[full, i // ROWS] = mix(bands[full, i // ROWS] + lowest + np.uint64(i))
    counts = np.bincount(rows * GROUPS + (hashes % np.uint64(GROUPS)).astype(np.int64), minlength=len(block) * GROUPS)
    points = np.minimum(counts, MOST_COUNT).astype("<u2").reshape(len(block), GROUPS)
    low = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - _KEPT_BYTES :])
    cuts = np.concatenate(([0], np.cumsum(n)))
    flat = pa.array(bands.view(np.int64).ravel())
    return [
        pa.array(n),
        pa.array(keys.view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * BANDS), flat),
        pa.array([p.tobytes() for p in points], pa.binary()),
        pa.array([low[a:b].T.tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
    ]


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(_KEPT_BYTES, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, 8 - _KEPT_BYTES :] = planes.T
    return out.view("<u8").ravel()


def needed_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Least number of common shingles of sets of sizes ``a`` and ``b`` that reach ``percent`` of their union."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """An R-tree of group counts: boxes of points, each known by its largest counts and its smallest set.

    A count of ``MOST_COUNT`` stands for that many or more, and bounds nothing.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        points = np.where(points >= MOST_COUNT, np.iinfo(np.int32).max, points)
        self.order = np.lexsort((points[:, 0], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.begin = np.arange(0, len(sizes), LEAF)
        self.top = np.maximum.reduceat(self.points, self.begin, axis=0)
        self.least = np.minimum.reduceat(self.sizes, self.begin)

    def pairs(self, percent: int, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of points of different groups whose smaller counts add up to the overlap they need, and what is over."""
        group = group[self.order]
        for i, a in enumerate(self.begin):
            bound = np.minimum(self.top[i], self.top[i:]).sum(axis=1)
            for j in np.flatnonzero(bound >= needed_overlap(self.least[i], self.least[i:], percent)) + i:
                b = self.begin[j]
                left, right = slice(a, a + LEAF), slice(b, b + LEAF)
                apart = group[left, None] != group[None, right]
                if not apart.any():
                    continue
                shared = np.minimum(self.points[left, None], self.points[None, right]).sum(axis=2)
                need = needed_overlap(self.sizes[left, None], self.sizes[None, right], percent)
                x, y = np.nonzero(apart & (shared >= need))
                later = x + a < y + b
                x, y = x[later], y[later]
                yield self.order[x + a], self.order[y + b], (shared - need)[x, y]

    def closest(self, percent: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of ``pairs``, the one with the most left over for each point."""
        most, other = np.full(len(group), -1), np.zeros(len(group), dtype=np.int64)
        for x, y, over in self.pairs(percent, group):
            order = np.argsort(over)  # of several pairs of a point, the last is kept
            for a, b in ((x[order], y[order]), (y[order], x[order])):
                better = over[order] > most[a]
                most[a[better]], other[a[better]] = over[order][better], b[better]
        found = np.flatnonzero(most >= 0)
        return found, other[found]


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that ``edges`` (a, b) lead to, for every node with an edge but the roots.

    Alternates between linking larger and smaller neighbours to the smallest
    one; rounds grow with the logarithm of the longest path.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        stars = materialize(small.union(smallest).distinct())


def _linked(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets overlap by ``percent`` of their union; only their sets are moved."""
    pairs = materialize(pairs)
    ids = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), 2_000_000)
    sets = signed.select("set_key", "shingles").join(ids, "set_key", "left_semi").dropDuplicates(["set_key"])
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return materialize(joined.mapInArrow(verify, "a bigint, b bigint"))


def _tree_pairs(members: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs that the trees let through, from (tree, set_key, root, n_shingles, counts); all, or each point's closest."""
    slices = F.ceil(F.col("n") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("set_key", "tree"), slices).cast("int")
    sized = members.join(members.groupBy("tree").agg(F.count("*").alias("n")), "tree")
    # Every pair of slices of a large tree meets in a tree of its own.
    dealt = sized.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other")).select(
        F.xxhash64("tree", F.least("own", "other"), F.greatest("own", "other")).alias("tree"),
        *["set_key", "root", "n_shingles", "counts"],
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if batch or rest else None
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            tree = table["tree"].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(tree[1:] != tree[:-1]) + 1, [len(tree)]))
            if batch is not None:  # the last tree may go on in the next batch
                rest = table.slice(cuts[-2]).to_batches()[0]
                cuts = cuts[:-1]
            keys, roots, sizes = (table[c].to_numpy() for c in ("set_key", "root", "n_shingles"))
            data = table["counts"].combine_chunks()
            found: set[tuple[int, int]] = set()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                points = np.frombuffer(b"".join(data.slice(a, b - a).to_pylist()), dtype="<u2").reshape(-1, GROUPS)
                boxes = CountTree(points.astype(np.int32), sizes[a:b])
                for x, y, *_ in [boxes.closest(percent, roots[a:b])] if closest else boxes.pairs(percent, roots[a:b]):
                    x, y = keys[a:b][x], keys[a:b][y]
                    found.update(zip(np.minimum(x, y).tolist(), np.maximum(x, y).tolist(), strict=True))
            pairs = np.array(sorted(found), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    sorted_trees = dealt.repartition("tree").sortWithinPartitions("tree")
    return sorted_trees.mapInArrow(search, "a bigint, b bigint").distinct()


def group_similar_texts(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when at least ``percent`` of all their distinct shingles
    of ``size`` words are in both; ``component_id`` is the smallest doc_id that
    links lead to. A text of fewer words is one shingle. Null and empty texts
    have none and stay alone. Repeated rows are copies of each other; rows
    without id take part and get their group's id. Other columns are ignored.
    """
    bound_arrow_batches(docs.sparkSession)
    return _groups(docs, size, percent)


@without_leftovers
def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_key", "bands", "counts", "shingles"]
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *_signatures(block, size)], names)

    schema = "doc_id bigint, n_shingles bigint, set_key bigint, bands array<bigint>, counts binary, shingles binary"
    signed = materialize(docs.select("doc_id", "text").mapInArrow(sign, schema))
    firsts = [F.first(c).alias(c) for c in ("n_shingles", "bands", "counts")]
    points = materialize(
        signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least_id"), *firsts)
    )

    trees = points.select("set_key", F.posexplode("bands").alias("band", "key")).select(
        "set_key", F.xxhash64("band", "key").alias("tree")
    )
    shared = trees.groupBy("tree").agg(F.count("*").alias("n"), F.min("set_key").alias("centre")).where("n > 1")
    filed = materialize(trees.join(shared.select("tree", "centre"), "tree"))
    nearest = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    centres = filed.where("set_key != centre").groupBy(F.col("set_key").alias("a"), F.col("centre").alias("b"))
    stars = centres.agg(F.count("*").alias("n")).withColumn("rank", F.row_number().over(nearest))
    links = _linked(stars.where(F.col("rank") <= STARS).select("a", "b"), signed, percent)

    for closest in (True, False):
        roots = components(links)
        rooted = filed.join(roots, F.col("set_key") == F.col("node"), "left").select(
            "tree", "set_key", F.coalesce("root", "set_key").alias("root")
        )
        open_trees = rooted.groupBy("tree").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
        members = rooted.join(open_trees.select("tree"), "tree").join(
            points.select("set_key", "n_shingles", "counts"), "set_key"
        )
        # The roots stand for the links so far.
        links = roots.toDF("a", "b").union(_linked(_tree_pairs(materialize(members), percent, closest), signed, percent))

    roots = components(links)
    rooted = points.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least_id", F.coalesce("root", "set_key").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    homes = rooted.join(ids, "root").select("set_key", "component_id")
    known = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return known.join(homes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return group_similar_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
