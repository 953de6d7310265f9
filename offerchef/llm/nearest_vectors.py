"""Exact nearest vectors by inner product.

Vectors are kept as postings: for each component (term), the rows that have it and their
weights. A query goes through its terms one at a time and adds their weighted postings to a
dense array of scores, so every candidate is scored and zeros cost nothing. Each block of
candidates gives its best ones, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerchef.config import fresh_path
from offerchef.sources.staging import stage

#: Vectors in a block of candidates and in a block of queries.
BLOCK_ROWS, QUERY_ROWS = 4096, 512
#: Components of the queries that are broadcast at a time (16 bytes each).
WAVE_COMPONENTS = 4_000_000

POSTINGS = "ids array<long>, terms array<int>, counts array<int>, rows array<int>, weights array<long>"


def whole_numbers(vector: Column, factor: int) -> Column:
    """floor(factor * x) for every component; null if the vector is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(factor * x.cast("double"))))


def _postings(rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                sizes = [len(v) for v in part["vector"]]
                weights = np.concatenate([*part["vector"], np.zeros(0, np.int64)]).astype(np.int64)
                row = np.repeat(np.arange(len(part)), sizes)
                term = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                held = weights != 0
                order = np.argsort(term[held], kind="stable")
                terms, counts = np.unique(term[held], return_counts=True)
                block = (part["id"].to_numpy(), terms.astype(np.int32), counts.astype(np.int32), row[held][order].astype(np.int32), weights[held][order])
                yield pd.DataFrame([block], columns=["ids", "terms", "counts", "rows", "weights"])

    return run


def _lists(terms: np.ndarray, counts: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    ends = np.cumsum(counts)
    return {int(t): (rows[e - n : e], weights[e - n : e]) for t, n, e in zip(terms, counts, ends)}


def score_block(queries: dict, asked: int, candidates: dict, held: int) -> np.ndarray:
    """Scores of all queries against all candidates of a block, term after term."""
    scores = np.zeros((asked, held), dtype=np.int64)
    for term, (rows, weights) in queries.items():
        if term not in candidates:
            continue
        there, values = candidates[term]
        for row, weight in zip(rows.tolist(), weights.tolist()):
            if len(there) == held:
                scores[row] += weight * values
            else:
                scores[row, there] += weight * values
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, wave_components: int = WAVE_COMPONENTS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (whole numbers; missing components count as
    0). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. A candidate with the query's own id is left out. Rows with a null id or vector
    take no part. Candidates that repeat may each take a rank; of queries that share an id,
    the smallest vector is asked. Queries with more than ``wave_components`` components go in
    waves, each of which stores its result, so the plan stays the same at every size.
    """
    asked = queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    held = candidates.where("id is not null and vector is not null").select("id", "vector").mapInPandas(_postings(BLOCK_ROWS), POSTINGS)
    components = asked.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    waves = components // wave_components + 1
    if waves > 1:  # every wave reads the postings again
        asked, held = stage(asked, "queries"), stage(held, "postings")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                lists, found = _lists(b.terms, b.counts, b.rows, b.weights), []
                scores = score_block(_lists(b.q_terms, b.q_counts, b.q_rows, b.q_weights), len(b.q_ids), lists, len(b.ids))
                for query, row in zip(b.q_ids, scores):
                    others = b.ids != query
                    ids, row = b.ids[others], row[others]
                    best = best_of(row, ids, k)
                    found.append(np.column_stack((np.full(len(best), query), ids[best], row[best])))
                yield pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best_of_wave(wave: int) -> DataFrame:
        # Queries of one wave are broadcast; their size is bounded by ``wave_components``.
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave).coalesce(1).mapInPandas(_postings(QUERY_ROWS), POSTINGS)
        part = part.select(*[F.col(c).alias(f"q_{c}") for c in part.columns])
        found = held.crossJoin(F.broadcast(part)).mapInPandas(search, "query_id long, vec_id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    if waves == 1:
        return best_of_wave(0)
    folder = fresh_path(queries.sparkSession, "nearest")
    for wave in range(waves):
        best_of_wave(wave).write.parquet(f"{folder}/wave={wave}")
    return queries.sparkSession.read.parquet(folder).drop("wave")
