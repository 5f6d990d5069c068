"""Link near-duplicate embeddings through spherical-cap filters.

A filter is a direction; a vector passes it when their inner product is large, that is when the
vector lies in the cap around it.  Near vectors share caps far more often than others.  Directions
are product codes: after a random rotation, one of K codewords for each half of the vector, so K * K
directions cost 2 K inner products, and decoding lists just the pairs of codewords that can exceed
the threshold.  Vectors that share a filter are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.links import star_links
from kiln.operators.components import connected_components
from kiln.tables import read_table
from kiln.workspace import write_step

#: Vectors of one filter compared at once; fuller filters are cut into blocks of this size.
BLOCK_ROWS = 1024
#: Vectors that a filter is meant to hold at most; comparing fewer at once costs more than it saves.
HELD = 512
#: How many of two vectors' filters are compared first, in search of one that they share.
FIRST_FILTERS = (6, 16)


@dataclass(frozen=True)
class CapFilters:
    """Filters for unit vectors.

    Each of ``tables`` rotations has ``codewords ** 2`` directions, of which a vector passes about
    ``passed``, and at least the best.  With the defaults over 99.9 % of pairs at cosine 0.93 in 64 dimensions share a filter.
    More codewords make filters that fewer vectors share.
    """

    tables: int = 16
    codewords: int = 32
    passed: float = 2.5
    seed: int = 11

    def grown(self, rows: int) -> CapFilters:
        """Codewords doubled until each filter holds at most about ``HELD`` of so many vectors.

        Finer filters miss more pairs, which passing a few more of them makes up for.
        """
        doubled = 0
        while rows * self.passed > HELD * (self.codewords << doubled)**2:
            doubled += 1
        return replace(self, codewords=self.codewords << doubled, passed=self.passed + doubled / 4)

    @cache
    def _codes(self, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Codewords of the two halves of every table, turned back into the vectors' own space."""
        random, half = np.random.default_rng([self.seed, size]), (size + 1) // 2
        tables = []
        for _ in range(self.tables):
            turn = np.linalg.qr(random.standard_normal((size, size)))[0]
            codes = [random.standard_normal((part.shape[1], self.codewords)) for part in (turn[:, :half], turn[:, half:])]
            codes = [c * np.sqrt(len(c)) / np.linalg.norm(c, axis=0) if len(c) > 1 else np.array([[-1.0, 1.0]])[:len(c)]
                     for c in codes]
            tables.append((turn[:, :half] @ codes[0], turn[:, half:] @ codes[1]))
        return tables

    @cache
    def _least(self, size: int) -> list[float]:
        """For each table, the score that random unit vectors reach with ``passed`` directions on average."""
        x = np.random.default_rng([self.seed, size, 1]).standard_normal((256, size))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        rank = int(self.passed * len(x))
        least = []
        for codes in self._codes(size):
            first, second = (np.sort(x @ c, axis=1)[:, -64:] for c in codes)  # the best pairs are of good codewords
            scores = np.sort((first[:, :, None] + second[:, None, :]).ravel())
            least.append(float(scores[-min(rank, len(scores))]))
        return least

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every filter that a row of unit ``vectors`` passes."""
        rows, filters = [], []
        for table, ((first, second), least) in enumerate(zip(self._codes(vectors.shape[1]), self._least(vectors.shape[1]))):
            a, b = vectors @ first, vectors @ second
            limit = np.minimum(least, a.max(axis=1) + b.max(axis=1) - 1e-9)[:, None]
            row, i = np.nonzero(a >= limit - b.max(axis=1, keepdims=True))
            at, j = np.nonzero(b[row] >= limit[row] - a[row, i][:, None])
            rows.append(row[at])
            filters.append((table * self.codewords + i[at]) * self.codewords + j)
        return np.concatenate(rows), np.concatenate(filters)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column without null lists, and where those of each list begin; the last place is the end."""
    begins = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), begins - begins[0]


def _rows_of(column: pa.ListArray) -> np.ndarray:
    """A list column as an array with one row of values per list, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def passed_filters(vector: str | Column, rows: str | Column, filters: CapFilters) -> Column:
    """Ascending filters that a vector passes, grown for ``rows`` vectors; vectors may differ in length."""
    @F.arrow_udf("array<int>")
    def of(vectors: pa.Array, rows: pa.Array) -> pa.Array:
        sizes, rows = np.diff(vectors.offsets.to_numpy()), rows.to_numpy()
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int32)] * len(vectors)
        for size, among in np.unique(np.column_stack([sizes, rows]), axis=0).tolist():
            at = np.flatnonzero((sizes == size) & (rows == among))
            x = _rows_of(vectors.take(pa.array(at))).astype(float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            row, passed = filters.grown(among).decode(x / np.linalg.norm(x, axis=1, keepdims=True))
            order = np.lexsort((passed, row))
            for k, part in zip(at, np.split(passed[order], np.searchsorted(row[order], np.arange(1, len(at))))):
                found[k] = part
        return pa.array(found, pa.list_(pa.int32()))
    return of(vector, rows)


def _close_pairs(x: np.ndarray, own: np.ndarray, blocks: tuple[int, int], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of unit vectors ``x`` at ``min_cosine`` or above, one of each of the two ``blocks``."""
    same = blocks[0] == blocks[1]
    left = np.arange(len(x)) if same else np.flatnonzero(own == blocks[0])
    right = left if same else np.flatnonzero(own == blocks[1])
    i, j = np.nonzero(x[left] @ x[right].T >= min_cosine)
    i, j = left[i], right[j]
    return (i[i < j], j[i < j]) if same else (i, j)


def _share_none_before(filters: np.ndarray, this: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of rows of ``filters`` (ascending, -1 after the last) share no filter below ``this``.

    Near vectors mostly share one of their first filters, so few pairs need the comparison of all.
    """
    filters = np.where(filters < this, filters, -1)
    left = np.arange(len(i))
    for width in (*[w for w in FIRST_FILTERS if w < filters.shape[1]], filters.shape[1]):
        some = filters[:, :width]
        kept = []
        for start in range(0, len(left), 4096):
            pairs = left[start:start + 4096]
            a, b = some[i[pairs]][:, :, None], some[j[pairs]][:, None, :]
            kept.append(pairs[~((a == b) & (a >= 0)).any(axis=(1, 2))])
        left = np.concatenate(kept) if kept else left
    none = np.zeros(len(i), dtype=bool)
    none[left] = True
    return none


def link_vectors(nodes: DataFrame, min_cosine: float, filters: CapFilters) -> DataFrame:
    """Links among ``nodes``, a saved table of ``node``, ``kind``, ``vector`` and ``copies``.

    Only vectors of one kind and length are compared.  Returns ``node``, ``links`` (copies of linked
    vectors) and ``reached`` (a linked node); a node can have several rows, whose links add up.  A
    pair is counted in the first filter that it shares, so nothing is counted twice and no pair of a
    large group becomes a row.
    """
    among = nodes.groupBy("kind").agg(F.count(F.lit(1)).alias("among"))
    coded = write_step(nodes.join(among, "kind").withColumn("filters", passed_filters("vector", "among", filters)).drop("among"),
                       "cap-filters")
    place = [F.col("kind"), F.size("vector").alias("size"), F.explode("filters").alias("filter")]
    full = write_step(coded.select(*place).groupBy("kind", "size", "filter").agg(F.count(F.lit(1)).alias("rows"))
                      .filter(F.col("rows") > BLOCK_ROWS)
                      .select("kind", "size", "filter", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")),
                      "full-filters")
    dealt = (coded.select(*place, "node", "copies", "vector", "filters").join(full, ["kind", "size", "filter"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("kind", "size", "filter").alias("place"), F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right"), "block", "filter", "node", "copies", "vector", "filters"))
    key = ["place", "left", "right"]
    sorted_rows = dealt.repartition(*key).sortWithinPartitions(*key)

    def linked(columns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Links of a batch that holds whole groups only."""
        place, left, right, block, this, node, copies = (
            columns.column(name).to_numpy(zero_copy_only=False)
            for name in ("place", "left", "right", "block", "filter", "node", "copies"))
        (values, value_at), (passed, passed_at) = _flat(columns.column("vector")), _flat(columns.column("filters"))
        cuts = np.flatnonzero(np.diff(place) | np.diff(left) | np.diff(right)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(columns)]):
            if end - start < 2:
                continue
            x = values[value_at[start]:value_at[end]].reshape(end - start, -1).astype(float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            i, j = _close_pairs(x, block[start:end], (left[start], right[start]), min_cosine)
            if not len(i):
                continue
            sizes = np.diff(passed_at[start:end + 1])
            filters = np.full((end - start, sizes.max()), -1, dtype=np.int32)
            filters[np.arange(sizes.max()) < sizes[:, None]] = passed[passed_at[start]:passed_at[end]]
            first = _share_none_before(filters, this[start], i, j)
            i, j = i[first], j[first]
            if not len(i):
                continue
            weight = copies[start:end]
            count = np.bincount(i, weight[j], end - start) + np.bincount(j, weight[i], end - start)
            ends, lowest = star_links(i, j)
            reached = np.arange(end - start)
            reached[ends] = lowest
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[start:end][some]), pa.array(count[some].astype(np.int64)), pa.array(node[start:end][reached[some]])],
                ["node", "links", "reached"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            ids = [batch.column(name).to_numpy(zero_copy_only=False) for name in key]
            changed = np.flatnonzero(np.any([np.diff(x) != 0 for x in ids], axis=0)) + 1
            before = [x.column(name)[-1].as_py() for x in rest[-1:] for name in key]
            if before and before != [x[0] for x in ids]:
                changed = np.union1d([0], changed).astype(int)
            if not len(changed):
                rest.append(batch)
                continue
            yield from linked(pa.concat_batches([*rest, batch.slice(0, changed[-1])]))
            rest = [batch.slice(changed[-1])]
        if rest:
            yield from linked(pa.concat_batches(rest))

    return sorted_rows.mapInArrow(compare, "node long, links long, reached long")


def group_vectors(df: DataFrame, key: str, vector: str, kind: str, min_cosine: float = 0.93,
                  filters: CapFilters = CapFilters()) -> DataFrame:
    """Near duplicates among vectors of one kind.

    Returns ``key``, ``n_links`` (other vectors at ``min_cosine`` or above) and ``component_id`` (the
    smallest key reachable by links).  The number of filters follows that of a kind's vectors.  Rows that
    repeat key, vector and kind are one vector and give one row.  Equal vectors are compared once for all of
    them.  Null and zero vectors, those with a null, infinite or undefined component and those without a
    kind link with nothing.
    """
    usable = (F.col("kind").isNotNull() & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(kind).alias("kind")).distinct()
    rows = write_step(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    nodes = write_step(rows.filter("usable").groupBy("kind", "vector")
                       .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"))
                       .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = write_step(link_vectors(nodes.select("node", "kind", "vector", "copies"), min_cosine, filters), "vector-links")
    groups = connected_components(links, "node", "reached")
    joined = (nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    found = joined.join(lowest, "component").select(
        "kind", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.filter("usable").join(found, ["kind", "vector"]).select("key", "n_links", "component_id")
    alone = rows.filter("not usable").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).withColumnRenamed("key", key)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding, compared within its label.

    ``kept`` marks the vector with the smallest id of each group.
    """
    groups = group_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
