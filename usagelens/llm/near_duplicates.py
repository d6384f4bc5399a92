"""Groups documents whose sets of word shingles are similar, by a multi-index join of MinHash signatures.

A signature of 8-bit symbols is split into chunks. Two signatures that differ in
few symbols have a chunk with at most ``errors`` differences, so every chunk is
indexed once for each choice of symbols to leave out, and similar documents meet
under some key. Candidates are then confirmed on their full shingle sets.

Documents with equal sets are one node. Under each key, nodes are first compared
with the one that shares most keys with others, usually the original of a group
of copies. Only nodes that this leaves in different groups are compared with
each other, in blocks, so a large group of copies never forms its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.remote import ship_package_with_tasks
from .bloom import BlockedBloom
from .components import connected_components
from .shingles import digest, shingle_sets, signatures
from .store import join_by_row, stored


@dataclass(frozen=True)
class SignatureIndex:
    """Chunks of a signature, symbols per chunk, and symbols that may differ in a chunk.

    All pairs of signatures that differ in at most ``chunks * (errors + 1) - 1``
    symbols share a key. At similarity 0.8 the chance that none of the default
    chunks matches is 2 in 10,000, and it falls steeply above.
    """

    chunks: int = 8
    symbols: int = 6
    errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.symbols

    def keys(self, signature: np.ndarray) -> np.ndarray:
        """One column of keys for each chunk and choice of symbols kept."""
        kept = list(combinations(range(self.symbols), self.symbols - self.errors))
        columns = []
        for number, (chunk, places) in enumerate((c, k) for c in range(self.chunks) for k in kept):
            key = np.full(len(signature), number, dtype=np.int64)
            for p in places:
                key = (key * 257) ^ signature[:, chunk * self.symbols + p]
            columns.append(key)
        return np.stack(columns, axis=1)


MIN_SIMILARITY_PERCENT = 80
#: Words in a shingle.
WIDTH = 5
#: Nodes of one head, on average, in a block; blocks are compared with each other.
BLOCK = 50
#: Rows that Python gets at a time: texts to sign, and pairs of blocks to compare.
SIGNED_ROWS, BLOCK_ROWS = 1000, 20
_SIGNED = "row long, doc_id {id}, key_text long, n_shingles long, digest binary, signature binary, shingles array<int>"


def _signed(docs: DataFrame, doc_id: str, text: str, index: SignatureIndex, width: int) -> DataFrame:
    """Per document row: size, digest and signature of its shingle set, and the set as 32-bit hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(3), width))
            signed = iter(signatures([s for s in sets if len(s)], index.length))
            short = [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.cumsum([0] + [len(s) for s in short]).astype(np.int32), np.concatenate(short) if short else np.zeros(0, np.int32)),
            ], names=["row", "doc_id", "key_text", "n_shingles", "digest", "signature", "shingles"])

    ship_package_with_tasks()
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("key_text"), F.col(text).alias("text")
    )
    return rows.mapInArrow(sign, _SIGNED.format(id=docs.schema[doc_id].dataType.simpleString()))


def _index(nodes: DataFrame, index: SignatureIndex) -> DataFrame:
    """``key`` and ``node`` for every key of every node's signature."""

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, index.length)
            keys = index.keys(signature)
            node = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(node)], names=["key", "node"])

    return nodes.select("node", "signature").mapInArrow(enumerate_keys, "key long, node long")


def _members(keys: DataFrame) -> DataFrame:
    """``key``, ``node`` and the key's ``head`` for all keys that several nodes share."""
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    members = stored(keys.join(shared, "key"), "shared-members")
    ranked = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node").select("key", "node", "met")
    heads = ranked.groupBy("key").agg(F.max(F.struct("met", "node")).alias("head")).select("key", F.col("head.node").alias("head"))
    return stored(members.select("key", "node").join(heads, "key"), "key-heads")


def _with_sets(pairs: DataFrame, signed: DataFrame, *nodes: str) -> DataFrame:
    """``pairs`` with size and shingles of the named nodes; a filter spares the shuffle all other sets."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = BlockedBloom.of(pairs.select(F.explode(F.array(*[F.xxhash64(n) for n in nodes]))).distinct())
    sets = signed.where(wanted.may_hold(wanted.column(), F.xxhash64("row"))).select("row", "n_shingles", "shingles")
    for n in nodes:
        pairs = pairs.join(sets.toDF(n, f"n_{n}", f"set_{n}"), n)
    return pairs


def _links_to_heads(members: DataFrame, signed: DataFrame) -> DataFrame:
    """The heads' links with the nodes that share their keys, confirmed on full shingle sets."""
    pairs = members.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * common >= MIN_SIMILARITY_PERCENT * (F.col("n_a") + F.col("n_b") - common)
    return stored(_with_sets(pairs, signed, "a", "b").where(similar).select("a", "b"), "links")


def _links_beside_heads(members: DataFrame, groups: DataFrame, signed: DataFrame) -> DataFrame:
    """Links between nodes that met one head but were left in different groups.

    The nodes that met a head are packed into blocks, and so are those that it
    isn't linked with. Whole blocks are then compared with each other, each pair
    in a row of its own, so that only links, never pairs of nodes, become rows
    and a large group spreads over many tasks.
    """
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_nodes = placed.join(several, "key").select("head", "node", "component").distinct()
    met = stored(_with_sets(open_nodes, signed, "node"), "met-heads")
    home = stored(met.where("node = head").select("head", F.col("component").alias("home")), "head-groups")
    left = stored(met.join(home, "head").where("component <> home").drop("home"), "left-apart")
    n_blocks = F.floor(F.count("*") / BLOCK + 1)
    sizes = left.groupBy("head").agg(n_blocks.alias("n_left")).join(met.groupBy("head").agg(n_blocks.alias("n_met")), "head")
    sizes = stored(sizes, "head-sizes")

    def packed(nodes: DataFrame, n: str, name: str) -> DataFrame:
        dealt = nodes.join(sizes, "head").groupBy("head", "n_met", F.pmod(F.xxhash64("node"), n).alias("block"))
        return dealt.agg(F.collect_list(F.struct("node", "component", "set_node")).alias(name))

    facing = packed(left, "n_left", "others").select("head", "others", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_met") - 1)).alias("block"))
    facing = packed(met.where("node <> head"), "n_met", "some").join(facing, ["head", "block"]).select("some", "others")
    return stored(facing.mapInArrow(_compare_blocks, "a long, b long").distinct(), "links", BLOCK_ROWS)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the nodes of two blocks that are in different groups."""
    for batch in batches:
        found = []
        for some, block in zip(*batch.columns):
            others = block.values
            sets, names, components = others.field("set_node"), others.field("node").to_numpy(), others.field("component").to_numpy()
            sizes = sets.value_lengths().to_numpy()
            every = sets.flatten().to_numpy()
            for node, component, shingles in zip(*(some.values.field(name) for name in ("node", "component", "set_node"))):
                own = np.sort(shingles.values.to_numpy())
                spot = np.minimum(np.searchsorted(own, every), len(own) - 1)
                common = np.add.reduceat((own[spot] == every).astype(np.int64), np.cumsum(sizes) - sizes)
                close = 100 * common >= MIN_SIMILARITY_PERCENT * (len(own) + sizes - common)
                apart = components != component.as_py()
                found += [(min(node.as_py(), o), max(node.as_py(), o)) for o in names[close & apart].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def find_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", index: SignatureIndex = SignatureIndex(), width: int = WIDTH
) -> DataFrame:
    """Per document row: ``row``, id, text hash, size of its shingle set and its group's smallest id.

    Null and empty texts have no shingles and stand alone. Repeated rows and
    other texts with equal sets are in one group; documents without an id take
    part, but never name a group that has one with an id. Sets are compared by
    32-bit hashes, so a chance collision can shift a common count by one, once
    in some 30,000 pairs of usual length. Other columns are ignored.
    """
    signed = stored(_signed(docs, doc_id, text, index, width), "shingles", SIGNED_ROWS)
    nodes = stored(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.first("signature").alias("signature"), F.min("doc_id").alias("first_id")),
        "nodes",
    )
    members = _members(_index(nodes, index))
    links = _links_to_heads(members, signed)
    groups = connected_components(links)
    groups = connected_components(links.union(_links_beside_heads(members, groups, signed)))

    named = nodes.select("digest", "node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named, "node-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_digest = named.join(smallest, "component").select("digest", "component", "component_id")
    slim = signed.select("row", "doc_id", "key_text", "n_shingles", "digest")
    grouped = slim.where("n_shingles > 0").join(by_digest, "digest").drop("digest")
    alone = slim.where("n_shingles = 0").select("row", "doc_id", "key_text", "n_shingles", F.col("row").alias("component"), F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone)


def keep_one_of_each_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", index: SignatureIndex = SignatureIndex(), width: int = WIDTH
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest id, null ids last."""
    found = stored(find_near_duplicates(docs, doc_id, text, index, width), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    winners = found.groupBy("component").agg(F.min(order).alias("best")).select(F.col("best.row").alias("row"), F.lit(1).alias("wins"))
    keys = found.join(winners, "row", "left").groupBy(F.col("doc_id").alias("key_id"), "key_text").agg(F.count("wins").alias("wins"), F.count("*").alias("rows"))
    keys = stored(keys.where("wins = 0 or rows > wins"), "near-duplicate-rows")
    kept = join_by_row(docs, keys.where("wins = 0").select("key_id", "key_text"), doc_id, text, "left_anti")
    repeated = keys.where("wins > 0").select("key_id", "key_text")
    if repeated.isEmpty():
        return kept
    # Rows repeated with the same id and text can't be told apart by their key; one of each stays.
    once = join_by_row(kept, repeated, doc_id, text, "left_semi").dropDuplicates([doc_id, text])
    return join_by_row(kept, repeated, doc_id, text, "left_anti").unionByName(once)
