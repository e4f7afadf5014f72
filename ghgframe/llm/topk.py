"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into shards of bounded size.  A shard keeps, for each dimension, segments of
the vectors whose component there rounds to the same quantised impact (three leading bits and
the sign), in falling order of impact.  Queries take the segments score at a time: each adds
its impact times the query's component to all its members.  The length of what a vector still
has unprocessed bounds what can be missing from its score.  A search stops only once this
bound proves that few vectors can still be among the best, or all segments are done; those
possible members are then scored exactly.

Blocks of queries meet every shard, so no task holds more than one shard and one block.  A row
without id takes no part, nor does a vector that is null or holds nulls, NaN or infinities.
Missing components at the end of a shorter vector count as zero.  Equal rows are candidates
each on their own; rows with a query's id are never its candidates, and of several query rows
with one id the smallest vector counts.  Scores must fit a long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.llm.vectors import is_finite, matrix, whole_steps
from ghgframe.session import saved

#: Components in a shard, and in the queries of a block.
SHARD_SIZE = 1 << 19
BLOCK_SIZE = 1 << 17
#: Queries that share one pass over the segments of a shard.
TOGETHER = 64
#: Possible members for each place, at which exact scores cost less than more segments.
ENOUGH = 20

SHARD = ("shard int, width int, ids array<long>, vectors array<long>, dims array<int>, "
         "impacts array<double>, ends array<int>, members array<int>")


def quantised(x: np.ndarray) -> np.ndarray:
    """Each number with its three leading bits, in the middle of those that share them."""
    part, power = np.frexp(np.abs(x).astype(float))
    return np.copysign(np.ldexp((np.floor(part * 8) + 0.5) / 8, power), x)


def segments(x: np.ndarray) -> dict[str, np.ndarray]:
    """The posting segments of a shard's vectors, largest impacts first.

    Segment i adds ``impacts[i]`` in dimension ``dims[i]`` to ``members[ends[i - 1]:ends[i]]``.
    """
    row, dim = np.nonzero(x)
    impact = quantised(x[row, dim])
    order = np.lexsort((row, impact, dim, -np.abs(impact)))
    row, dim, impact = row[order], dim[order], impact[order]
    new = np.flatnonzero((np.diff(dim) != 0) | (np.diff(impact) != 0)) + 1
    ends = np.append(new, len(row))[:len(row)]
    return {"dims": dim[ends - 1].astype(np.int32), "impacts": impact[ends - 1],
            "ends": ends.astype(np.int32), "members": row.astype(np.int32)}


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vectors`` (vec_id, x): its vectors and their segments."""
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    shards = max(1, -(-n * width // SHARD_SIZE))

    def built(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        x = matrix(table["x"], width)
        columns = {"shard": table["shard"][:1], "width": pa.array([width], pa.int32()),
                   "ids": pa.array([table["vec_id"].to_numpy()]),
                   "vectors": pa.array([x.ravel()]),
                   **{k: pa.array([v]) for k, v in segments(x).items()}}
        yield from pa.table(columns).to_batches()

    dealt = vectors.repartition(shards).select("vec_id", "x", F.spark_partition_id().alias("shard"))
    return saved(dealt.mapInArrow(built, SHARD), "impact-index")


class Shard:
    """One shard of the index in a worker's memory."""

    def __init__(self, row: dict):
        self.ids, self.dims, self.impacts, ends, self.members = (
            np.asarray(row[c]) for c in ("ids", "dims", "impacts", "ends", "members"))
        self.x = np.asarray(row["vectors"]).reshape(len(self.ids), row["width"])
        self.starts, self.ends = np.append(0, ends)[:-1].astype(int), ends
        # a proof is tried whenever the impacts have fallen by half
        self.steps = np.append(np.flatnonzero(np.diff(np.frexp(np.abs(self.impacts))[1])) + 1,
                               len(self.dims))

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """(query number, vector id, score) arrays of the k best of every query."""
        k = min(k, len(self.ids))
        weights = queries.T.astype(float)
        lengths = np.linalg.norm(weights, axis=0)
        own = self.ids[:, None] == query_ids
        scores = np.zeros((len(self.ids), len(queries)))
        left, at = self.x.astype(float), 0
        full = np.linalg.norm(left)
        for stop in self.steps:
            for i in range(at, stop):
                members = self.members[self.starts[i]:self.ends[i]]
                scores[members] += self.impacts[i] * weights[self.dims[i]]
                left[members, self.dims[i]] -= self.impacts[i]
            at = stop
            if np.linalg.norm(left) > full / 4 and stop < len(self.dims):
                continue
            possible = self._possible(scores, left, lengths, queries, own, k)
            if possible.sum() <= ENOUGH * k * len(queries):
                break
        vector, query = np.nonzero(possible)
        exact = self._exact(vector, query, queries)
        order = np.lexsort((self.ids[vector], -exact, query))
        query, vector, exact = query[order], vector[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], self.ids[vector[place < k]], exact[place < k]

    def _possible(self, scores, left, lengths, queries, own, k) -> np.ndarray:
        """Which vectors can be among the k best: those whose score, with all that is left of
        them, reaches the k-th of some exact scores."""
        missing = np.linalg.norm(left, axis=1)[:, None] * lengths
        reached = np.where(own, -np.inf, scores)
        leaders = np.argpartition(-reached, k - 1, axis=0)[:k]
        query = np.broadcast_to(np.arange(len(queries)), leaders.shape)
        exact = self._exact(leaders.ravel(), query.ravel(), queries).reshape(leaders.shape)
        known = np.where(np.take_along_axis(own, leaders, 0), -np.inf, exact).min(0)
        rounding = 1e-9 * (np.abs(scores) + missing) + 1e-6
        return (reached + missing + rounding >= known) & ~own

    def _exact(self, vector, query, queries) -> np.ndarray:
        found = np.zeros(len(vector), np.int64)
        for i in range(0, len(vector), 1 << 14):
            part = slice(i, i + (1 << 14))
            found[part] = np.einsum("ij,ij->i", self.x[vector[part]], queries[query[part]])
        return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest inner product per query,
    ties to the smaller id."""
    def taking_part(df):
        return (df.where(F.col(vec_id).isNotNull() & is_finite(vector))
                .select(F.col(vec_id).cast("long").alias("vec_id"), whole_steps(vector).alias("x")))

    index = build_index(taking_part(vectors))
    asked = saved(taking_part(queries).groupBy("vec_id").agg(F.min("x").alias("x")), "queries")
    last_shard = index.agg(F.max("shard")).first()[0]
    n, width = asked.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    blocks = max(1, -(-n * (width or 0) // BLOCK_SIZE))
    everywhere = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard or 0)))))
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [[], [], []]
        for row in shard.to_batches() if len(block) else []:
            index = Shard({c: row[c][0].values if pa.types.is_list(row[c].type) else row[c][0].as_py()
                           for c in row.schema.names})
            ids, x = block["vec_id"].to_numpy(), matrix(block["x"], index.x.shape[1])
            for i in range(0, len(ids), TOGETHER):
                query, vec, score = index.best(ids[i:i + TOGETHER], x[i:i + TOGETHER], k)
                for column, values in zip(found, (ids[i + query], vec, score)):
                    column.append(values)
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *values]))
                         for name, values in zip(("query_id", "vec_id", "score"), found)})

    near = (spread.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block"))
            .applyInArrow(searched, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
