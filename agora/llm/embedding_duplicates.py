"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are at distance sqrt(2 - 2 cosine), so a cosine limit is a
distance limit, epsilon. Vectors are range-sorted by the grid cells of width
epsilon they fall into on their leading principal dimensions and packed, in
that order, into blocks of bounded size. Blocks whose bounding boxes are
further apart than epsilon can't hold a link and never meet. The others are
joined recursively: two intervals are halved, and dropped once their boxes are
too far apart, until they are small enough for a matrix product in double
precision.

A block pair returns, per vector, the number of its links and one link to a
representative, not all pairs, so a dense group costs no quadratic output.
Equal vectors are folded to one with a count before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.sources.steps import StepTables

COSINE = 0.93
BLOCK = 2048
LEAF = 512
LEADING = 8
SAMPLE = 5000


def usable(vector: str):
    """Whether a vector has only finite components, one of them not zero."""
    return F.coalesce(
        F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the lowest id reachable by links and ``kept`` marks that
    row. Vectors that are null, zero, or hold null or non-finite components
    link with nothing, nor do vectors of different lengths.
    """
    store = StepTables(vectors.sparkSession, "embeddings")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    good = (F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector"))
    prints = {"h1": F.when(good, F.xxhash64("label", "vector")),
              "h2": F.when(good, F.xxhash64(F.lit(7), "label", "vector"))}
    distinct = store.keep(rows.where(good).withColumns(prints).groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.count("*").alias("copies")))
    basis = principal_basis(distinct)
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    label = distinct.schema["label"].dataType.simpleString()
    placed = store.keep(distinct.mapInArrow(_placer(basis, epsilon), f"id long, label {label}, copies long, dims int, "
                                 "cell array<int>, lead binary, unit binary"))
    order = ["label", "dims", "cell", "id"]
    blocks = store.keep(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pack, f"block long, label {label}, dims int, low array<double>, high array<double>, "
               "ids binary, copies binary, lead binary, units binary"))
    boxes = blocks.select("block", "label", "dims", "low", "high")
    other = boxes.select(F.col("block").alias("block_2"), "label", "dims", F.col("low").alias("low_2"),
                         F.col("high").alias("high_2"))
    gap = F.aggregate(F.zip_with(F.zip_with("low", "high_2", lambda a, b: a - b),
                                 F.zip_with("low_2", "high", lambda a, b: a - b),
                                 lambda a, b: F.greatest(a, b, F.lit(0.0))),
                      F.lit(0.0), lambda total, x: total + x * x)
    near = boxes.join(other, ["label", "dims"]).where("block <= block_2").where(gap <= epsilon ** 2).select(
        "block", "block_2")
    sides = ["ids", "copies", "lead", "units"]
    pairs = (near.join(blocks.select("block", "dims", *sides), "block")
             .join(blocks.select(F.col("block").alias("block_2"), *[F.col(c).alias(f"{c}_2") for c in sides]),
                   "block_2")
             .select("block", "block_2", "dims", *sides, *[f"{c}_2" for c in sides]))
    linked = store.keep(pairs.mapInArrow(_joiner(cosine, epsilon), "id long, links long, root long"))
    groups = connected_components(linked, "id", "root")

    totals = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = store.keep(distinct.select("h1", "h2", "id", "copies").join(totals, "id", "left")
                       .join(groups.withColumnRenamed("node", "id"), "id", "left")
                       .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "id").alias("component_id")))
    store.keep_only(found)
    return (rows.withColumns(prints).select("id", "h1", "h2").join(found, ["h1", "h2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def principal_basis(distinct: DataFrame, sample: int = SAMPLE) -> dict[int, np.ndarray]:
    """Leading principal directions per vector length, fitted on about ``sample`` vectors."""
    total = distinct.count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(1), "id"), 12) / 2.0 ** 52
    rows = distinct.where(draw * total < sample).select("vector").collect()
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row.vector), []).append(_unit(np.array(row.vector)))
    basis = {}
    for length, units in by_length.items():
        _, directions = np.linalg.eigh(np.cov(np.array(units), rowvar=False, bias=True).reshape(length, length))
        basis[length] = directions[:, ::-1][:, :LEADING]
    return basis


def _unit(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.sqrt(scaled @ scaled)


def _placer(basis: dict[int, np.ndarray], epsilon: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {n: batch.column(batch.schema.get_field_index(n)) for n in ("id", "label", "copies", "vector")}
            units = [_unit(np.array(v)) for v in column["vector"].to_pylist()]
            # Any orthonormal directions bound the distance; the first axes serve an unseen length.
            leads = [u @ basis[len(u)] if len(u) in basis else u[:LEADING] for u in units]
            yield pa.RecordBatch.from_arrays(
                [column["id"], column["label"], column["copies"], pa.array([len(u) for u in units], pa.int32()),
                 pa.array([np.floor(x / epsilon).astype(np.int32) for x in leads], pa.list_(pa.int32())),
                 pa.array([x.tobytes() for x in leads], pa.binary()),
                 pa.array([u.tobytes() for u in units], pa.binary())],
                ["id", "label", "copies", "dims", "cell", "lead", "unit"])
    return place


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of up to ``BLOCK`` vectors of one label and length, in grid order."""
    names = ["block", "label", "dims", "low", "high", "ids", "copies", "lead", "units"]
    types = None
    held: list[dict] = []

    def block() -> pa.RecordBatch:
        lead = np.array([np.frombuffer(r["lead"]) for r in held])
        values = [min(r["id"] for r in held), held[0]["label"], held[0]["dims"], lead.min(axis=0), lead.max(axis=0),
                  np.array([r["id"] for r in held], np.int64).tobytes(),
                  np.array([r["copies"] for r in held], np.int64).tobytes(), lead.tobytes(),
                  b"".join(r["unit"] for r in held)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        label = batch.schema.field("label").type
        types = [pa.int64(), label, pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()),
                 *[pa.binary()] * 4]
        for row in batch.to_pylist():
            if held and (len(held) == BLOCK or row["label"] != held[0]["label"] or row["dims"] != held[0]["dims"]):
                yield block()
                held.clear()
            held.append(row)
    if held:
        yield block()


def _joiner(cosine: float, epsilon: float):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for end in ("", "_2"):
                    ids = np.frombuffer(row["ids" + end], np.int64)
                    sides.append((ids, np.frombuffer(row["copies" + end], np.int64),
                                  np.frombuffer(row["lead" + end]).reshape(len(ids), -1),
                                  np.frombuffer(row["units" + end]).reshape(len(ids), row["dims"])))
                ids, links, roots = join_blocks(*sides, row["block"] == row["block_2"], cosine, epsilon)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)],
                                                 ["id", "links", "root"])
    return join


def join_blocks(first: tuple, second: tuple, same: bool, cosine: float, epsilon: float
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, linked rows, representative) of each vector of two blocks that has a link between them."""
    n, m = len(first[0]), len(second[0])
    ids = first[0] if same else np.concatenate((first[0], second[0]))
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    shift = 0 if same else n
    stack = [(0, n, 0, m)]
    while stack:
        a, b, c, d = stack.pop()
        if same and c < a:
            continue
        left, right = first[2][a:b], second[2][c:d]
        gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
        if gap @ gap > epsilon ** 2:
            continue
        if max(b - a, d - c) > LEAF:
            # Both sides are halved at the same places, so that a block meets itself in whole intervals.
            mid, cut = (a + b) // 2, (c + d) // 2
            stack += [(i, j, k, e) for i, j in ((a, mid), (mid, b)) for k, e in ((c, cut), (cut, d)) if i < j and k < e]
            continue
        hits = first[3][a:b] @ second[3][c:d].T >= cosine
        if same and a == c:
            np.fill_diagonal(hits, False)
        links[a:b] += hits @ second[1][c:d]
        if not (same and a == c):
            links[shift + c:shift + d] += first[1][a:b] @ hits
        for place, lowest in _lowest_reachable(hits, np.arange(a, b), np.arange(shift + c, shift + d)):
            p, q = find(place), find(lowest)
            root[max(p, q)] = min(p, q)
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], ids[[find(int(x)) for x in linked]] if len(linked) else ids[:0]


def _lowest_reachable(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each linked row and column with the lowest place it reaches within ``hits``."""
    used_rows, used_columns = hits.any(axis=1), hits.any(axis=0)
    hits, rows, columns = hits[used_rows][:, used_columns], rows[used_rows], columns[used_columns]
    low_rows, low_columns, none = rows, columns, np.iinfo(np.int64).max
    while hits.size:
        new_rows = np.minimum(low_rows, np.where(hits, low_columns, none).min(axis=1))
        new_columns = np.minimum(low_columns, np.where(hits, new_rows[:, None], none).min(axis=0))
        if (new_rows == low_rows).all() and (new_columns == low_columns).all():
            break
        low_rows, low_columns = new_rows, new_columns
    yield from zip(rows.tolist(), low_rows.tolist())
    yield from zip(columns.tolist(), low_columns.tolist())
