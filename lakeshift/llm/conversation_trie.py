"""Merge conversations that begin alike into a trie of turns.

The trie shows which prefixes a batch of conversations shares, and so how much text a
trainer or a cache can process once instead of once a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.sketches import count_keys, surely_rare
from lakeshift.llm.textarrays import mix
from lakeshift.session import run_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IDS_A_ROW = 1 << 16
#: A node with a ten-thousandth of all prefixes is sent to every task; there are 10,000 at most.
_HOT_SHARE = 10_000


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the hashes of single turns into hashes of prefixes; rows come in order of conversation and depth."""
    last = np.zeros((2, 1), dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        depth = batch.column("depth").to_numpy()
        turns = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("one", "two")])
        # Column 0 is the row before this batch, which the first rows may continue.
        chain = np.concatenate((last, np.zeros_like(turns)), axis=1)
        order = np.argsort(depth, kind="stable")
        cuts = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            at = order[a:b]
            if depth[at[0]]:
                chain[:, at + 1] = mix(chain[:, at] * _STEP + turns[:, at])
        last = chain[:, -1:].copy()
        before = np.where(depth == 0, np.uint64(0), chain[:, :-1])
        keys = [pa.array(np.ascontiguousarray(k).view(np.int64)) for k in (*chain[:, 1:], *before)]
        kept = [batch.column(c) for c in ("conv_id", "depth", "before", "total", "last")]
        yield pa.RecordBatch.from_arrays([*kept, *keys], _PATH_COLUMNS)


_PATH_COLUMNS = ["conv_id", "depth", "before", "total", "last", "one", "two", "up_one", "up_two"]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation, the empty one included, under a 128-bit hash.

    ``before`` counts the bytes of text before the prefix's last turn, ``total`` those of
    the conversation; ``last`` marks the whole conversation.
    """
    turns = turns.where("conv_id is not null")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("one"),
                        F.xxhash64(text, role).alias("two"), F.octet_length(text).cast("long").alias("size"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id is not null"))
    none = F.lit(0).cast("long")
    roots = ids.distinct().select(F.col("conv_id").cast("long"), F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), none, none, none)
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "one", "two")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return said.union(roots).select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("depth"), "one", "two",
        (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"),
        F.sum("size").over(whole).alias("total"), F.lead("kind").over(order).isNull().alias("last"),
    ).mapInArrow(_chained, "conv_id long, depth long, before long, total long, last boolean, one long, two long, up_one long, up_two long")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order and comma-joined.

    Ids travel in rows of up to 65,536, and a task reads one row after another, so a node at
    which very many conversations end needs no more memory than any other.
    """
    rows = ends.groupBy("one", "two", F.floor(F.col("conv_id") / _IDS_A_ROW).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(batch.column(c).to_pylist() for c in ("one", "two", "ids"))):
                if (one, two) != node:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = (one, two), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield batch_of(done)
        if node is not None:
            yield batch_of([(*node, running.hexdigest())])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["one", "two", "ends_sha256"])

    return (rows.repartition("one", "two").sortWithinPartitions("one", "two", "part")
            .mapInArrow(digest, "one long, two long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``.  A
    conversation's turns are ordered by ``turn``, null first, and equal numbers by a hash of
    their content; repeated rows are turns of their own.  A null role or text reads as empty;
    rows without a ``conv_id`` belong to no conversation.  ``conversations`` may name further
    ``conv_id`` values, which have no turns.  Without any conversation there is no node.

    A count-min table of all prefixes proves most of them to belong to one conversation.
    What follows such a prefix is written out where it stands; the others are grouped exactly.

    A node is known by the smallest conversation that begins with it and its depth:

    - ``conv_id``, ``depth``, and ``parent_conv_id`` (null for the root);
    - ``n_convs`` conversations that begin with it, ``n_children`` nodes one turn longer,
      ``n_leaves`` nodes without children under it, itself included;
    - ``saved_bytes``: text under it, itself included, that need not be processed again;
    - ``ends_sha256``: digest of the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")
    _paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    n_paths = paths.count()
    alone = surely_rare(spark, count_keys(paths.select("one"), 2, n_paths))

    # The parent of the root is the root's own key, 0, which all conversations share.
    tagged = paths.withColumn("tail", (F.col("depth") > 0) & alone("up_one"))
    no_end = F.sha2(F.lit("").cast("binary"), 256)
    tails = tagged.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_end).alias("ends_sha256"))

    tagged.where("not tail").drop("tail").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    (shared.groupBy("one", "two").agg(
        F.min("conv_id").alias("owner"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"), F.min("before").alias("before"), F.min("up_one").alias("up_one"),
        F.min("up_two").alias("up_two")).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A conversation is the smallest one of a node from some depth on, down to its end.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("top"), F.min("before").alias("inherited"),
        F.bool_or((F.col("n_convs") == 1) | (F.col("n_convs") == F.col("n_ends"))).alias("has_leaf"))
    # So sums over a subtree are sums over its conversations: each adds the turns it shares
    # with a smaller one, the child that it owns and the leaf that it owns.
    under = shared.join(owned, "conv_id", "left").groupBy("one", "two").agg(
        F.count_if(~F.col("last") & (F.col("top") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("has_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.coalesce("inherited", "total") - F.col("before"))).alias("saved_bytes"))

    tops = owned.select(F.col("conv_id").alias("owner"), F.col("top").alias("depth"), F.lit(True).alias("is_top"))
    placed = nodes.join(tops, ["owner", "depth"], "left")
    inner = placed.where("is_top is null").select("one", "two", F.col("owner").alias("parent_conv_id"))
    heads = placed.where("is_top and depth > 0").select("one", "two", "up_one", "up_two")
    parents = nodes.select(F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("owner").alias("parent_conv_id"),
                           (F.col("n_convs") * _HOT_SHARE >= n_paths).alias("hot"))
    joined = heads.join(F.broadcast(parents.where("hot")), ["up_one", "up_two"], "left")
    rest = joined.where("hot is null").drop("parent_conv_id", "hot").join(parents.where("not hot"), ["up_one", "up_two"])
    parent = inner.union(joined.where("hot").select("one", "two", "parent_conv_id")).union(rest.select("one", "two", "parent_conv_id"))

    ends = _digests(shared.where("last").select("one", "two", "conv_id"))
    return (nodes.select("one", "two", F.col("owner").alias("conv_id"), "depth", "n_convs")
            .join(under, ["one", "two"]).join(parent, ["one", "two"], "left").join(ends, ["one", "two"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", no_end).alias("ends_sha256"))
            .union(tails))
