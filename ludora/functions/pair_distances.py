"""Jaccard distances between two groups of term sets, for Arrow tables in Spark's cogrouped tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms that at least one of this many items has are counted by a matrix product, the others by their items.
COMMON = 32


def distance_function(
    channels: Sequence[str], penalties: Sequence[float], k: int | None = None, hashes: int = 0
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function of a table of queries and one of items that gives (query_id, item_id, d_<channel> ...) per pair.

    With ``k``, only the ``k`` items with the least distance in any channel are
    kept per query, the smallest ids first among equals; a query's ``limit``, if
    there is one, bounds that distance too. With ``hashes``, a channel counts
    only where the ``sig_<channel>`` of both, of that many numbers, agree in one.
    """
    common = COMMON  # the function below takes all it needs along to other machines

    def term_sets(table: pa.Table, channel: str) -> tuple[np.ndarray, np.ndarray]:
        lists = pa.concat_arrays(table[channel].chunks)
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        return sizes, lists.flatten().to_numpy(zero_copy_only=False)

    def shared_terms(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        rows, columns = (np.repeat(np.arange(len(sizes)), sizes) for sizes, _ in (a, b))
        shape = len(a[0]), len(b[0])
        if not (len(rows) and len(columns)):
            return np.zeros(shape)
        terms, places = np.unique(b[1], return_inverse=True)
        found = np.minimum(np.searchsorted(terms, a[1]), len(terms) - 1)
        known = terms[found] == a[1]
        rows, found = rows[known], found[known]
        holders = np.bincount(places)
        frequent = holders * common > shape[1]
        number = np.cumsum(frequent) - 1
        left, right = (np.zeros((n, frequent.sum()), np.float32) for n in shape)
        for matrix, owners, term in ((left, rows, found), (right, columns, places)):
            often = frequent[term]
            matrix[owners[often], number[term[often]]] = 1
        counts = (left @ right.T).astype(np.float64)
        rare = ~frequent[found]
        rows, found = rows[rare], found[rare]
        n = holders[found]
        first = (np.cumsum(holders) - holders)[found]
        entry = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
        cells = np.repeat(rows, n) * shape[1] + columns[np.argsort(places, kind="stable")[entry]]
        return counts + np.bincount(cells, minlength=counts.size).reshape(shape)

    def agreeing(queries: pa.Table, items: pa.Table, channel: str) -> np.ndarray:
        a, b = (term_sets(t, f"sig_{channel}")[1].reshape(-1, hashes) for t in (queries, items))
        return np.any([a[:, None, i] == b[None, :, i] for i in range(hashes)], axis=0)

    def nearest(score: np.ndarray, limit: np.ndarray | None) -> np.ndarray:
        """Which pairs to keep; the items lie in the order of their ids."""
        if limit is not None:
            score = np.where(score <= limit[:, None], score, np.inf)
        if k >= score.shape[1]:
            return score < np.inf
        last = np.partition(score, k - 1, axis=1)[:, k - 1 : k]
        nearer, equal = score < last, (score == last) & (score < np.inf)
        room = k - nearer.sum(axis=1, keepdims=True)
        return nearer | (equal & (np.cumsum(equal, axis=1) <= room))

    def distances(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not (queries.num_rows and items.num_rows):
            none = pa.array([], pa.int64())
            empty = {f"d_{c}": none.cast(pa.float64()) for c in channels}
            return pa.table({"query_id": none, "item_id": none, **empty})
        items = items.sort_by("item_id")
        query_ids, item_ids = queries["query_id"].to_numpy(), items["item_id"].to_numpy()
        found = []
        for channel, penalty in zip(channels, penalties, strict=True):
            a, b = term_sets(queries, channel), term_sets(items, channel)
            both = shared_terms(a, b)
            either = a[0][:, None] + b[0][None, :] - both
            with np.errstate(invalid="ignore"):
                distance = 1.0 - both / either  # two empty sets have none
            if penalty:
                distance += penalty
            if hashes:
                distance[~agreeing(queries, items, channel)] = np.nan
            found.append(distance)
        kept = query_ids[:, None] != item_ids[None, :]
        if k is not None:
            score = np.fmin.reduce(found)
            score[~kept | np.isnan(score)] = np.inf
            kept = nearest(score, queries["limit"].to_numpy() if "limit" in queries.column_names else None)
        rows, columns = np.nonzero(kept)
        values = {f"d_{c}": pa.array(d[rows, columns], from_pandas=True) for c, d in zip(channels, found, strict=True)}
        return pa.table({"query_id": query_ids[rows], "item_id": item_ids[columns], **values})

    return distances
