"""Near-duplicate embeddings through an index of pivot permutations.

A few reference vectors are pivots. Each vector is described by the pivots nearest to it, in order, and stands in the
inverted list of each. A vector looks up the list of its nearest pivot; those that share more pivots with it are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components, forest
from barwise.sources.sinks import work_dir

#: Pivots that describe a vector, and how many two vectors must share to be compared.
NEAREST, SHARED = 8, 2
#: One pivot for so many vectors, within bounds. Pivots are a sample; every vector is indexed.
PER_PIVOT, PIVOTS = 200, (16, 2048)
#: Vectors of either side that are compared in one group; longer lists are cut into blocks.
BLOCK = 2048


def _units(batches):
    """Unit vectors (float64) and an id that equal vectors share; null for a vector without a direction."""
    for batch in batches:
        units = []
        for v in batch.column("embedding").to_pylist():
            x = np.array([np.nan] if v is None else [np.nan if y is None else y for y in v], float)
            top = np.abs(x).max() if len(x) else 0.0
            if not (np.isfinite(top) and top > 0):
                units.append(None)
                continue
            x = x / top
            units.append((x / np.sqrt(x @ x)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _postings(pivots: list[bytes]):
    by_size: dict[int, np.ndarray] = {}
    for size in {len(p) for p in pivots}:
        by_size[size] = np.array([i for i, p in enumerate(pivots) if len(p) == size])

    def run(batches):
        for batch in batches:
            units = batch.column("unit").to_pylist()
            near: list[list[int]] = [[]] * len(units)
            for size in {len(u) for u in units}:
                rows = [i for i, u in enumerate(units) if len(u) == size]
                own = by_size.get(size)
                if own is None:  # too rare a length for a pivot: a list of its own
                    found = np.full((len(rows), 1), -size)
                else:
                    marks = np.frombuffer(b"".join(pivots[i] for i in own)).reshape(len(own), -1)
                    likeness = np.frombuffer(b"".join(units[i] for i in rows)).reshape(len(rows), -1) @ marks.T
                    found = own[np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST]]
                for i, x in zip(rows, found.tolist(), strict=True):
                    near[i] = x
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))], [*batch.schema.names, "near"])

    return run


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(table), -1)
        near = table.column("near").to_pylist()
        numbers = {p: i for i, p in enumerate(sorted({p for x in near for p in x}))}
        marks = np.zeros((len(table), len(numbers)), np.float32)
        marks[np.repeat(np.arange(len(near)), [len(x) for x in near]), [numbers[p] for x in near for p in x]] = 1
        here, there = np.flatnonzero(asks), np.flatnonzero(~asks)
        nearest = np.array([numbers[x[0]] for x in near])
        rows: list[tuple] = []
        asked = np.zeros(len(there), np.int64)
        for at in range(0, len(here), 512):
            part = here[at : at + 512]
            good = marks[part] @ marks[there].T >= min(SHARED, len(numbers))
            good &= units[part] @ units[there].T >= least
            good &= node[part][:, None] != node[there]
            rows += [(x, None, n) for x, n in zip(node[part].tolist(), (good @ copies[there]).tolist(), strict=True) if n]
            finds = marks[part][:, nearest[there]] > 0  # the listed vector's own search leads to the asking one
            asked += copies[part] @ (good & ~finds)
            i, j = np.nonzero(good)
            rows += [(x, y, 0) for x, y in forest(node[part][i], node[there][j])]
        rows += [(x, None, n) for x, n in zip(node[there].tolist(), asked.tolist(), strict=True) if n]
        a, b, n = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    return run


def _apart(pivots: list[bytes], least: float) -> list[bytes]:
    """Leaves out each pivot that would be linked with one before it, so that all of a dense group have the same near ones."""
    kept: dict[int, list[np.ndarray]] = {}
    for pivot in pivots:
        x, others = np.frombuffer(pivot), kept.setdefault(len(pivot), [])
        if not others or (np.array(others) @ x).max() < least:
            others.append(x)
    return [x.tobytes() for others in kept.values() for x in others]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for rows (vec_id, embedding).

    Vectors with a cosine of ``least`` or more are linked. Null or zero vectors, and those with a null or non-finite
    component, link with nothing; vectors of different lengths don't link. Vectors of one direction are compared once
    and count as often as they occur. ``component_id`` is the smallest vec_id reachable, ``kept`` whether it's the row's own.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    units = vectors.select("vec_id", "embedding").mapInArrow(_units, "vec_id long, unit binary").checkpoint()
    nodes = units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = nodes.checkpoint()
    wanted = min(max(nodes.count() // PER_PIVOT, PIVOTS[0]), PIVOTS[1])
    pivots = [bytes(r["unit"]) for r in nodes.orderBy(F.xxhash64("unit"), "node").limit(wanted).select("unit").collect()]
    lists = nodes.mapInArrow(_postings(_apart(pivots, least)), "unit binary, node long, copies long, near array<int>").checkpoint()
    places = lists.select("node", "copies", "unit", "near", F.explode("near").alias("list"))
    asking = lists.select("node", "copies", "unit", "near", F.get("near", F.lit(0)).alias("list"))
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(places, "n_there").join(blocks(asking, "n_here"), "list")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["list", "node", "copies", "unit", "near"]
    there = places.join(sizes, "list").select(*columns, F.lit(False).alias("asks"), every("n_here").alias("i"), own("n_there").alias("j"))
    here = asking.join(sizes, "list").select(*columns, F.lit(True).alias("asks"), own("n_here").alias("i"), every("n_there").alias("j"))
    # Dealt out by block: the blocks of a long list would otherwise stay in the list's one task.
    dealt = there.unionByName(here).repartition("list", "i", "j").groupBy("list", "i", "j")
    found = dealt.applyInArrow(_compare(least), "a long, b long, n long").checkpoint()
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("found")
    )
    component = F.coalesce("found", "vec_id")
    return units.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
