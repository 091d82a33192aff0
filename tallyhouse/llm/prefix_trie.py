"""A prefix trie of conversations: which openings they share, and how many words that saves.

1. A turn is named by a 128-bit digest of its role and text, a conversation by the list of
   its turns' digests. Conversations are dealt to shards by ranges of these lists, so that
   those with a common opening lie next to each other.
2. A task numbers its shard's turns and lays them out as padded matrices, one row for each
   conversation. ``numpy.lexsort`` orders the rows. A node starts where a column, or one before
   it, changes; these masks give how many turns each row shares with the row before it.
3. Every figure of a node is then a sum over its rows, taken by ``reduceat`` at each depth.
4. A task also sees the last row before its shard and the first one after it, but doesn't
   count them. Nodes that these rows belong to go on in another shard. Their parts are
   few, and are added up by a pass in order of shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

COLUMNS = 32  # turns of a conversation in one padded matrix; longer ones go on in the next
WORD = r"[^\x20\x09-\x0D]+"
_NONE = np.iinfo(np.int64).max
_PART = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_digest", pa.binary()),  # of the ids that end here; NULL if there are none
        ("shard", pa.int32()),
        ("node", pa.binary()),  # only for nodes that go on in another shard, with the ids that end here
        ("parent_node", pa.binary()),
        ("ends", pa.string()),
    ]
)
_PART_SQL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_digest binary, shard int, node binary, parent_node binary, ends string"
)


def sorted_rows(turns: np.ndarray, first: np.ndarray, lengths: np.ndarray, *ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lexicographic order of rows, and how many turns each row shares with the one before it.

    Row ``i`` is ``turns[first[i] : first[i] + lengths[i]]``, numbers from 0. Equal rows are
    ordered by ``ties``, the last of which counts most. The first row shares -1 turns.
    """
    order, shared = np.arange(len(lengths)), np.full(len(lengths), -1)
    run = np.zeros(len(lengths), int)  # rows of one run are equal so far
    places, base = order.copy(), 0
    while len(places):
        rows = order[places]
        column = base + np.arange(COLUMNS)
        inside = column < lengths[rows, None]
        padded = np.where(inside, turns[np.where(inside, first[rows, None] + column, 0)], -1) if len(turns) else inside - 1
        found = np.lexsort((*(t[rows] for t in ties), *padded.T[::-1], run[places]))
        order[places] = rows = rows[found]
        padded, own_run = padded[found], run[places]
        changed = np.logical_or.accumulate(padded[1:] != padded[:-1], axis=1)
        together = own_run[1:] == own_run[:-1]
        common = np.minimum(base + (~changed).sum(axis=1), np.minimum(lengths[rows[1:]], lengths[rows[:-1]]))
        shared[places[1:][together]] = common[together]
        if base == 0:
            shared[0] = -1
        run[places] = np.concatenate(([0], np.cumsum(changed[:, -1] | ~together)))
        base += COLUMNS
        places = places[lengths[rows] > base]
    return order, shared


def _shard_nodes(shard: int, conv: np.ndarray, side: np.ndarray, first: np.ndarray, lengths: np.ndarray, digests: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shard's nodes, depth by depth."""
    number = np.lexsort((digests[:, 1], digests[:, 0]))
    new = (digests[number[1:]] != digests[number[:-1]]).any(axis=1)
    turns = np.empty(len(digests), int)
    turns[number] = np.cumsum(np.concatenate(([0], new)))[: len(digests)]
    order, shared = sorted_rows(turns, first, lengths, conv, side)
    conv, side, first, lengths = conv[order], side[order], first[order], lengths[order]
    real = side == 0
    leaf = real & (np.append(shared[1:], -1) < lengths)
    members = np.where(real, conv, _NONE)
    before = np.concatenate(([0], np.cumsum(words)))  # words of all turns before each turn

    alive, depth = np.arange(len(conv)), 0
    owner = np.zeros(len(conv), int)  # each row's node at the depth above
    above, above_names = np.array([_NONE]), {}
    while real[alive].any():
        starts = shared[alive] < depth
        starts[0] = True
        runs = np.flatnonzero(starts)

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), runs)

        own, common, top = real[alive], shared[alive], first[alive]
        n_convs, smallest = total(own), np.minimum.reduceat(members[alive], runs)
        # A conversation saves the words of the turns that it shares with the one before it.
        kept = before[top + np.maximum(common, 0)] - before[top + max(depth - 1, 0)]
        saved = total(np.where(starts | ~own, 0, kept))
        children = total(own & (common <= depth) & (lengths[alive] > depth))
        leaves, open_ = total(leaf[alive]), total(~own) > 0
        parent = owner[alive[runs]]
        owner[alive] = np.cumsum(starts) - 1

        names = {}
        for i in np.flatnonzero(open_):
            turn = digests[top[runs[i]] + depth - 1].tobytes() if depth else b""
            names[i] = hashlib.md5(above_names.get(parent[i], b"") + turn).digest()
        ending = np.flatnonzero(own & (lengths[alive] == depth))
        node_of, at = np.unique(owner[alive[ending]], return_index=True)
        ids = {n: ",".join(map(str, c.tolist())) for n, c in zip(node_of.tolist(), np.split(conv[alive[ending]], at[1:]))}
        parent_open = [above_names.get(p) for p in parent.tolist()] if above_names else [None] * len(runs)
        kept_nodes = np.flatnonzero(n_convs)
        rows = pa.RecordBatch.from_arrays(
            [
                pa.array(smallest),
                pa.array(np.full(len(runs), depth)),
                pa.array(above[parent], mask=np.array([depth == 0 or p is not None for p in parent_open])),
                *(pa.array(c) for c in (n_convs, children, leaves, saved)),
                pa.array([hashlib.sha256(ids[i].encode()).digest() if i in ids and i not in names else None for i in range(len(runs))], pa.binary()),
                pa.array(np.full(len(runs), shard, np.int32)),
                pa.array([names.get(i) for i in range(len(runs))], pa.binary()),
                pa.array(parent_open, pa.binary()),
                pa.array([ids.get(i) if i in names else None for i in range(len(runs))], pa.string()),
            ],
            schema=_PART,
        )
        yield rows.take(pa.array(kept_nodes))
        above, above_names, depth = smallest, names, depth + 1
        alive = alive[lengths[alive] >= depth]


def _nodes(shard: pa.Table) -> pa.Table:
    shard = shard.combine_chunks()
    path = shard["path"].chunk(0)
    lengths = np.diff(path.offsets.to_numpy())
    first = path.offsets.to_numpy()[:-1] - path.offsets[0].as_py()
    digests = np.frombuffer(b"".join(path.flatten().to_pylist()), ">u8").reshape(-1, 2)
    words = shard["words"].chunk(0).flatten().to_numpy()
    conv, side = shard["conv_id"].to_numpy(), shard["side"].to_numpy()
    found = _shard_nodes(shard["shard"][0].as_py(), conv, side, first, lengths, digests, words)
    return pa.Table.from_batches(found, _PART)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from their parts, which arrive by node and shard."""
    node = None
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    done.append(node | {"ends_digest": ends.digest() if some else None})
                node, ends, some = part | {"ends": None}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"] is not None:
                ends.update(("," * some + part["ends"]).encode())
                some = True
        yield pa.RecordBatch.from_pylist(done, _PART)
    if node is not None:
        yield pa.RecordBatch.from_pylist([node | {"ends_digest": ends.digest() if some else None}], _PART)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: each conversation's turns in order, as digests and numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.md5(role), text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.digest").alias("path"), F.col("t.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the first ``depth`` turns (role and text) of its members. ``conv_id`` is
    the smallest member, ``parent_conv_id`` the parent's, ``n_convs`` the number of members,
    ``n_children`` and ``n_leaves`` count the nodes below it that follow at once and that end a
    branch (itself, if it has no child), ``saved_tokens`` is the number of words that needn't be
    processed again when each node of its subtree is processed once for all its members, and
    ``ends_sha256`` is the SHA-256 of the comma-joined ids of members without a further turn.

    Turns are ordered by ``turn``, NULL first, and then by a digest of role and text, so
    repeated rows are repeated turns. A NULL role or text is an empty one. Rows without a
    ``conv_id`` are left out. ``conversations`` may list ids (``conv_id``) that have no turn; they
    are members of the root. Without any conversation the result is empty. Other columns don't
    matter. A conversation's list of digests (20 bytes a turn) must fit in a row.
    """
    paths = conversation_paths(turns, conversations)
    dealt = paths.repartitionByRange("path", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = stored(dealt, "conversation_shards")
    in_order = Window.orderBy("shard")  # a row for each shard
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    near = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    sides = F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("path")), F.struct(F.lit(1).alias("side"), F.col("after").alias("path")))
    near = near.select("shard", F.explode(sides).alias("s")).where("s.path is not null")
    near = near.select("shard", "s.side", F.lit(0).cast("long").alias("conv_id"), "s.path", F.transform("s.path", lambda _: F.lit(0)).alias("words"))
    rows = shards.withColumn("side", F.lit(0)).unionByName(near)
    parts = stored(rows.groupBy("shard").applyInArrow(_nodes, _PART_SQL), "trie_nodes")

    split = parts.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
    joined = stored(split.mapInArrow(_added_up, _PART_SQL), "joined_nodes")
    nodes = parts.where("node is null").unionByName(joined)
    parents = joined.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent"))
    below = nodes.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("parent"))
    result = nodes.where("parent_node is null").unionByName(below.drop("parent"))
    return result.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce(F.lower(F.hex("ends_digest")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
