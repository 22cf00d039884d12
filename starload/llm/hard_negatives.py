"""Hard negatives for training embeddings: rows of another label that score close to a positive.

Rows are compared with each anchor one dimension at a time, in the order in which the
anchor's own components shrink.  What the dimensions still unread can add to a score lies
between two bounds, which the smallest and largest component of each dimension give; a row
leaves the candidates as soon as its bounds put it outside every window, or behind enough
rows that are surely inside.  The scores of the rows that remain are exact.

Anchors and rows are dealt by a hash of their id into cells of a bounded size, each an
anchor group against a row slice, so neither a task's memory nor what is sent to it grows
with the table.  Each cell returns its best rows only, and the best of those are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows and anchors that meet in one cell, about.
SLICE_ROWS = 8192
GROUP_ANCHORS = 16384
# Dimensions read between two looks at the bounds.
STEP = 8


def integer_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """id, label and vector with each component x as floor(scale * x).

    Rows without an id, a label or a vector are left out, and so are those with a null,
    infinite or undefined component.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull()).where(finite)
    return usable.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("string").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("vector"),
    )


def columns_of(ids: pa.Array, labels: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and one row per dimension; a repeated id counts once, with its smallest label and vector.

    Vectors that are shorter than others end in zeros.
    """
    ids, labels = ids.to_numpy(), labels.to_numpy(zero_copy_only=False).astype(object)
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), max(sizes, default=0)), "i8")
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flat
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (ids[order][1:] == ids[order][:-1]).any():
        order = sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], matrix[i].tolist()))
        order = [i for k, i in enumerate(order) if not k or ids[i] != ids[order[k - 1]]]
    return ids[order], labels[order], np.ascontiguousarray(matrix[order].T)


def scan(query: np.ndarray, columns: np.ndarray, rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The given rows that `keep` leaves and their exact scores.

    keep takes each row's score so far and the least and most that is still to come, and
    says which rows stay.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    order = order[query[order] != 0]
    ends = np.stack([query[order] * columns[order].min(axis=1), query[order] * columns[order].max(axis=1)])
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), "i8")
    for start in range(0, len(order), STEP):
        for d in order[start : start + STEP]:
            scores += query[d] * columns[d][rows]
        end = min(start + STEP, len(order))
        stay = keep(scores, least[end], most[end])
        if not stay.all():
            rows, scores = rows[stay], scores[stay]
        if not len(rows):
            break
    return rows, scores


def first_by_score(rows: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores, of equal ones those that come first; rows ascend with their ids."""
    best = np.lexsort((rows, -scores))[:n]
    return rows[best], scores[best]


def at_least_nth(values: np.ndarray, n: int) -> int:
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else np.iinfo("i8").min


def shared_dimensions(queries: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The dimensions that both sides have, as no other one adds to a score; refuses scores beyond 64 bits."""
    shared = min(len(queries), len(columns))
    queries, columns = queries[:shared], columns[:shared]
    largest = zip(np.abs(queries).max(axis=1).tolist(), np.abs(columns).max(axis=1).tolist())
    if sum(a * b for a, b in largest) >= 1 << 62:
        raise OverflowError("components are too large for 64-bit scores")
    return queries, columns


def find_positives(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The n highest scoring rows of each anchor's own label within a cell."""

    def cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[], [], []]
        if anchors.num_rows and rows.num_rows:
            ids, labels, columns = columns_of(*(rows[c].combine_chunks() for c in ("id", "label", "vector")))
            own, own_labels, queries = columns_of(*(anchors[c].combine_chunks() for c in ("anchor_id", "label", "vector")))
            queries, columns = shared_dimensions(queries, columns)
            of_label = {name: np.flatnonzero(labels == name) for name in set(own_labels)}
            stay = lambda scores, least, most: scores + (most - least) >= at_least_nth(scores, n)
            for anchor, name, query in zip(own, own_labels, queries.T):
                mine = of_label[name]
                found = first_by_score(*scan(query, columns, mine[ids[mine] != anchor], stay), n)
                for values, new in zip(out, (np.full(len(found[0]), anchor), ids[found[0]], found[1])):
                    values.append(new)
        columns = [pa.array(np.concatenate(v) if v else [], pa.int64()) for v in out]
        return pa.Table.from_arrays(columns, names=["anchor_id", "positive_id", "positive_score"])

    return cell


def find_negatives(n: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each positive of an anchor, the n highest scoring rows of other labels within its window in a cell."""

    def cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[] for _ in range(5)]
        if anchors.num_rows and rows.num_rows:
            ids, labels, columns = columns_of(*(rows[c].combine_chunks() for c in ("id", "label", "vector")))
            own, own_labels, queries = columns_of(*(anchors[c].combine_chunks() for c in ("anchor_id", "label", "vector")))
            queries, columns = shared_dimensions(queries, columns)
            positives = dict(zip(anchors["anchor_id"].to_pylist(), anchors["positives"].to_pylist()))
            others = {name: np.flatnonzero(labels != name) for name in set(own_labels)}
            for anchor, name, query in zip(own, own_labels, queries.T):
                # The whole scores s with low * p <= 100 * s <= high * p; none for a negative p.
                windows = [(-(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100) for p in positives[anchor]]

                def stay(scores, least, most):
                    open_ = np.zeros(len(scores), bool)
                    for low, high in windows:
                        inside = (scores + least >= low) & (scores + most <= high)
                        floor = max(low, at_least_nth(scores[inside], n) + least) if inside.sum() >= n else low
                        open_ |= (scores + most >= floor) & (scores + least <= high)
                    return open_

                left, scores = scan(query, columns, others[name], stay)
                for p, (low, high) in zip(positives[anchor], windows):
                    inside = (scores >= low) & (scores <= high)
                    found = first_by_score(left[inside], scores[inside], n)
                    same = [np.full(len(found[0]), v) for v in (anchor, p["positive_id"], p["positive_score"])]
                    for values, new in zip(out, (*same, ids[found[0]], found[1])):
                        values.append(new)
        columns = [pa.array(np.concatenate(v) if v else [], pa.int64()) for v in out]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.Table.from_arrays(columns, names=names)

    return cell


def in_cells(anchors: DataFrame, rows: DataFrame, groups: int, slices: int, work: Callable, schema: str) -> DataFrame:
    """What `work` finds for every anchor group against every row slice."""
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = anchors.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"), each(slices, "slice"))
    right = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), each(groups, "group"))
    return left.groupBy("group", "slice").cogroup(right.groupBy("group", "slice")).applyInArrow(work, schema)


def best(found: DataFrame, by: list[str], n: int, score: str, key: str, rank: str) -> DataFrame:
    """The n rows of highest score for each `by`, ranked from 1; of equal scores the smaller key first."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= n)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows that fulfil the condition `anchors` are compared with all rows.  An anchor's
    positives are the other rows of its label with the highest scores; each positive's
    negatives are the highest scoring rows of other labels whose score lies within `window`,
    in percent of the positive's.  Scores are inner products of the components as whole
    numbers, floor(scale * x), so they are the same on every machine; of equal scores the
    smaller id comes first.  For rows left out and repeated ids see integer_vectors and
    columns_of; an anchor or positive without any negative has no row.
    """
    rows = integer_vectors(vectors, key, vector, label, scale)
    chosen = integer_vectors(vectors.where(anchors), key, vector, label, scale).withColumnRenamed("id", "anchor_id")
    total, asked = rows.count(), chosen.count()
    cells = max(1, -(-asked // GROUP_ANCHORS)), max(1, -(-total // SLICE_ROWS))
    found = in_cells(chosen, rows, *cells, find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = best(found, ["anchor_id"], positives, "positive_score", "positive_id", "_rank")
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = in_cells(
        chosen.join(near, "anchor_id"),
        rows,
        *cells,
        find_negatives(negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = best(found, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id", "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
