"""A Merkle manifest of a dataset: digests that prove which rows, in which order, a dataset holds.

Every row is a leaf.  The leaves of a group hang, in order, on a tree in which up to 16 neighbours share a
parent; the tops of all groups hang on a tree of the same kind.  Whoever knows the root can check one row
with the digests beside its way up (its proof) and needs no other row.

A tree is cut into superblocks of 16**3 neighbours.  Going up, each superblock is reduced to its top.  Going
down, each superblock's nodes are cogrouped with the outer nodes that its top needs, and one function finishes
the reduction inside it, joins the proofs and folds them.  No task holds more than one superblock and one way
up, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.sharding import number_within
from kiln.tables import read_table
from kiln.workspace import write_step

RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _written(value: str | Column) -> Column:
    """``-`` for null, else the value as text after its UTF-8 length: no two lists of values are written alike."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the given values, nulls apart from empty texts, as lowercase hex."""
    return F.sha2(F.concat(*map(_written, values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _layers(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """The nodes of a superblock and of every level above them, up to its top.

    The only superblock of a tree is reduced until one node remains, any other by all its levels.
    """
    layers = [nodes]
    while len(layers[-1]) > 1 if whole_tree else len(layers) <= LEVELS:
        last = layers[-1]
        layers.append([digest("".join(last[i:i + RUN])) for i in range(0, len(last), RUN)])
    return layers


def _siblings(layers: list[list[str]]) -> Iterator[list[tuple[str, str]]]:
    """For each node of the lowest layer, the digests left and right of its way up to the superblock's top."""
    for place in range(len(layers[0])):
        way = []
        for layer in layers[:-1]:
            run, at = place - place % RUN, place
            way.append(("".join(layer[run:at]), "".join(layer[at + 1:run + RUN])))
            place //= RUN
        yield way


def _fold(node: str, way: list[tuple[str, str]]) -> str:
    for left, right in way:
        node = digest(left + node + right)
    return node


# A superblock with number 0 that is not full is its tree's only one; a full one has all levels either way.
def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    ordered = nodes.sort_values("place")["node"].tolist()
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "node": _layers(ordered, key[1] == 0)[-1]})


def _ways(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    above = [tuple(pair) for pair in zip(outer["left"][0], outer["right"][0])]
    ways = [way + above for way in _siblings(_layers(nodes["node"].tolist(), key[1] == 0))]
    return pd.DataFrame({"tree": key[0], "place": nodes["place"].to_numpy(), "subroot": outer["subroot"][0],
                         "root": outer["root"][0], "left": [[left for left, _ in way] for way in ways],
                         "right": [[right for _, right in way] for way in ways]})


def _proofs(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    above = [tuple(pair) for pair in zip(outer["left"][0], outer["right"][0])]
    proofs, folded = [], []
    for received, way in zip(nodes["received"], _siblings(_layers(nodes["node"].tolist(), key[1] == 0))):
        way += above
        proofs.append(digest("".join(left + right for left, right in way)))
        folded.append(_fold(received, way))
    return pd.DataFrame({"key": nodes["key"].to_numpy(), "leaf": nodes["node"].to_numpy(), "subroot": outer["subroot"][0],
                         "root": outer["root"][0], "proof_sha256": proofs, "folded_root": folded})


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long").alias("block")


def _cogrouped(nodes: DataFrame, outer: DataFrame):
    """Superblocks of nodes beside the way up from each superblock's top."""
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def _raise_tree(nodes: DataFrame) -> list[DataFrame]:
    """``tree, place, node`` of the given nodes, of their superblocks' tops, and so on until each tree has one top."""
    tiers = [nodes]
    while True:
        tops = tiers[-1].select("tree", "place", "node").groupBy("tree", _block()).applyInPandas(
            _top, "tree string, place long, node string")
        tiers.append(write_step(tops, "manifest-tops"))
        if tiers[-1].filter("place > 0").isEmpty():
            return tiers


def _descend(tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """The way up from every node of the lowest of the given tiers, from the ways of the trees' tops."""
    for nodes in reversed(tiers):
        top = _cogrouped(nodes.select("tree", "place", "node"), top).applyInPandas(
            _ways, "tree string, place long, subroot string, root string, left array<string>, right array<string>")
    return top


def manifest(df: DataFrame, key: str, group: str, leaf: str, received: str | None = None) -> DataFrame:
    """The manifest of ``df``: one row per row, with its digest's place in the dataset.

    ``leaf`` holds the rows' digests (:func:`row_digest`) and ``received`` those of copies to check; null or
    no ``received`` stands for the row itself.  Leaves are ordered by ``key`` (null first, equal keys by
    digest) within their ``group`` (null is a group), groups by name, byte by byte.

    Returns ``key``, ``leaf``, ``subroot`` (top of the group), ``root``, ``proof_sha256`` (digest of the
    proof, lowest level first, left to right), ``folded_root`` (the received digest folded with the proof) and
    ``verified`` (it equals the root).  Other columns are not carried.  An empty table has an empty manifest.
    """
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(group).alias("name"),
                     _written(group).alias("tree"), F.col(leaf).alias("node"),
                     F.coalesce(F.col(received or leaf), F.col(leaf)).alias("received"))
    leaves = write_step(number_within(rows.orderBy("name", "order", "node"), "tree", "place")
                        .select("key", "name", "tree", "place", "node", "received"), "manifest-leaves")
    tiers = _raise_tree(leaves)
    names = leaves.filter("place = 0").select("name", "tree")
    groups = write_step(number_within(tiers[-1].select("tree", "node").join(names, "tree").orderBy("name")
                                      .select(F.lit("").alias("all"), "tree", "node"), "all", "place"), "manifest-groups")
    over = _raise_tree(groups.select(F.col("all").alias("tree"), "place", "node"))
    none = F.array().cast("array<string>")
    way = _descend(over[:-1], over[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("node").alias("root"),
                                              none.alias("left"), none.alias("right")))
    tops = groups.join(way.select("place", "root", "left", "right"), "place").select(
        "tree", F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "left", "right")
    outer = _descend(tiers[1:-1], tops)
    proved = _cogrouped(leaves.select("tree", "place", "node", "key", "received"), outer).applyInPandas(
        _proofs, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.select(F.col("key").cast(df.schema[key].dataType).alias(key), *proved.columns[1:],
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents`` by source, checked against copies of which a fifth are altered.

    Where 5 divides the CRC-32 of the decimal doc_id, the received copy's text has lost its capital letters
    A to Z; ``verified`` is false for every copy that this changes.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    digests = docs.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"),
                          F.when(altered, row_digest(*fields, F.translate("text", UPPER, LOWER))).alias("received"))
    return manifest(digests, "doc_id", "source", "leaf", "received")
