"""The prefix trie of conversations: every opening that conversations share, with what sharing it saves.

Distinct conversations are sorted by their turns, so that those with a common opening are neighbours.
How many turns two neighbours share is the weight of the edge between them.  Union-find takes the edges in
descending weight: each merge of components makes the node where they branch, and the turns between two
branching nodes are nodes with the same members.

Chunks of the sorted conversations are worked on apart.  A node whose members may go on in a neighbouring
chunk is handed over as a partial one, named by a digest of its turns; partial nodes of the same name
are then merged by adding them up.  Every node, leaf and text is counted in the chunk in which it first
appears, so sums over chunks hold whatever the borders are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import map_arrow, runs, stored
from vigil.operators.sizing import fits_broadcast

#: Distinct conversations in a chunk: two to the power of this.
CHUNK_BITS = 14
#: Bytes that stand for one turn.
TURN = 16
#: Conversation ids that share all but their last bits are put in one text before they are hashed.
ID_BITS = 16
NODES = ("name binary, parent_name binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least id, count and digest of the ids of each conversation text, from its sorted pieces."""
    done: list[tuple] = []
    last, digest, least, count = None, None, 0, 0
    for batch in batches:
        for sequence, piece_least, piece_count, ids in zip(*(batch.column(c).to_pylist() for c in ("sequence", "least", "n", "ids"))):
            if sequence != last:
                if digest:
                    done.append((least, count, digest.hexdigest()))
                last, digest, least, count = sequence, hashlib.sha256(ids.encode()), piece_least, piece_count
            else:
                digest.update(f",{ids}".encode())
                count += piece_count
        yield pa.RecordBatch.from_pylist([dict(zip(("least", "n", "ends"), row)) for row in done],
                                         pa.schema([("least", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]))
        done = []
    if digest:
        yield pa.RecordBatch.from_pydict({"least": [least], "n": [count], "ends": [digest.hexdigest()]})


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // TURN
    return int((np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)).argmax()) // TURN


def _names(path: bytes, depth: int) -> list[bytes]:
    """Digest of the first 0, 1, ... ``depth`` turns of a path."""
    digest = hashlib.md5()
    names = [digest.digest()]
    for k in range(depth):
        digest.update(path[k * TURN:(k + 1) * TURN])
        names.append(digest.digest())
    return names


@dataclass
class Component:
    """Neighbouring conversations with a common opening of ``depth`` turns; sums are over its rows."""

    first: int
    last: int
    depth: int
    least: int
    n_convs: int
    leaves: int
    #: Text of all members, and text of all turns that appear first in these rows.
    member_text: int
    new_text: int
    children: int = 0
    ends: str | None = None
    parent: "Component | None" = None


def merge_neighbours(rows: list[Component], shared: list[int]) -> list[Component]:
    """All branching nodes and rows, linked to their parents; ``shared[k]`` weighs the edge before row k."""
    found, up = list(rows), list(range(len(rows)))

    def top(k: int) -> int:
        while up[k] != k:
            up[k] = up[up[k]]
            k = up[k]
        return k

    for k in sorted(range(1, len(rows)), key=lambda k: (-shared[k], k)):
        left, right = top(k - 1), top(k)
        if found[left].depth > shared[k]:
            child = found[left]
            up.append(len(found))
            up[left] = len(found)
            left = len(found)
            found.append(replace(child, depth=shared[k], children=1, ends=None))
            child.parent = found[left]
        node, child = found[left], found[right]
        child.parent, up[right] = node, left
        node.children += 1
        node.last, node.least = child.last, min(node.least, child.least)
        for name in ("n_convs", "leaves", "member_text", "new_text"):
            setattr(node, name, getattr(node, name) + getattr(child, name))
    return found


def chunk_nodes(paths: list[bytes], lengths: list[list[int]], members: list[tuple[int, int, str]],
                before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """Nodes of the sorted ``paths`` of one chunk, those that neighbouring chunks may share with a name."""
    around = [before, *paths, after]
    shared = [-1 if a is None or b is None else shared_turns(a, b) for a, b in zip(around, around[1:])]
    texts = [np.concatenate([[0], np.cumsum(sizes)]).astype(int).tolist() for sizes in lengths]
    rows = [Component(k, k, len(text) - 1, least, n, int(shared[k + 1] < len(text) - 1), n * text[-1], text[-1] - text[max(shared[k], 0)], ends=ends)
            for k, (text, (least, n, ends)) in enumerate(zip(texts, members))]
    end = len(rows) - 1
    first_names, last_names = _names(paths[0], max(shared[0], 0)), _names(paths[-1], max(shared[-1], 0))

    def name(node: Component, depth: int) -> bytes | None:
        if depth == 0 or node.first == 0 and depth <= shared[0]:
            return first_names[depth]
        return last_names[depth] if node.last == end and depth <= shared[-1] else None

    for node in merge_neighbours(rows, shared):
        text, edge = texts[node.first], shared[node.first]
        top = node.parent.depth if node.parent else -1
        for depth in range(node.depth, top, -1):
            above = node if depth > top + 1 else node.parent
            parent_name = name(above, depth - 1) if above and depth else None
            known = text[max(depth - 1, 0)]
            new_text = node.new_text + text[max(edge, 0)] - text[max(edge, depth - 1, 0)]
            children = (node.children if depth == node.depth else 1) - (edge > depth)
            yield (name(node, depth), parent_name, node.least, depth, above.least if depth and not parent_name else None, node.n_convs,
                   children, node.leaves, node.member_text - node.n_convs * known - new_text, node.ends if depth == node.depth else None)


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for chunk in runs(batches, ["chunk"]):
        rows = chunk.to_pylist()
        own = [row for row in rows if row["n"]]
        before = rows[0]["path"] if not rows[0]["n"] else None
        after = rows[-1]["path"] if not rows[-1]["n"] else None
        nodes = chunk_nodes([r["path"] for r in own], [r["lengths"] for r in own], [(r["least"], r["n"], r["ends"]) for r in own], before, after)
        columns = list(zip(*nodes))
        schema = schema or [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], [f.split()[0] for f in NODES.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one on.

    Returns ``conv_id`` (the least of the conversations that start with it), ``depth`` (its turns),
    ``parent_conv_id`` (``conv_id`` of the opening one turn shorter), ``n_convs`` (conversations that start with it),
    ``n_children`` (openings one turn longer), ``n_leaves`` (openings without a longer one, among it and those that
    go on from it), ``saved_tokens`` (characters that need not be stored or computed again for it and those that go on
    from it: each last text counts once less than it has conversations) and ``ends_sha256`` (digest of the ids,
    ascending and joined by commas, of the conversations that end here).

    - ``conversations`` may list ids in ``conv_col``; those without turns count as empty conversations.
    - Turns are ordered by number (null first), equal numbers by role and a digest of the text.  A null role or text
      counts as empty; repeated rows are repeated turns.
    - Rows without a conversation id are left out.  No conversations give no rows.
    - A task holds the digests of one conversation's turns at once, not their texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"), F.length(text).alias("length")).alias("step")).where("conv_id IS NOT NULL")
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.length").alias("lengths"))
    if conversations is not None:
        listed = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        paths = paths.join(listed, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("lengths", F.array().cast("array<int>")).alias("lengths"))
    paths = stored(paths, "paths")

    # Copies of a conversation are counted where they lie and go on as one row.
    pieces = paths.groupBy(F.md5("path").alias("sequence"), F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.min("conv_id").alias("least"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    sorted_pieces = pieces.repartition("sequence").sortWithinPartitions("sequence", "part")
    members = map_arrow(sorted_pieces, _members, "least bigint, n bigint, ends string")
    distinct = members.join(paths.withColumnRenamed("conv_id", "least"), "least")
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path").select(
        F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS).alias("chunk"), "path", "lengths", "least", "n", "ends")
    ordered = stored(ordered, "ordered")

    # One row per chunk: its neighbours' nearest paths go along with it.
    borders = ordered.groupBy("chunk").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    by_chunk = Window.orderBy("chunk")
    near = borders.select("chunk", F.array(F.lag("high").over(by_chunk), F.lead("low").over(by_chunk)).alias("paths"))
    near = near.select("chunk", F.explode("paths").alias("path")).where("path IS NOT NULL")
    none = {"lengths": "array<int>", "least": "bigint", "n": "bigint", "ends": "string"}
    near = near.select("chunk", "path", *(F.lit(0 if c == "n" else None).cast(t).alias(c) for c, t in none.items()))
    nodes = stored(map_arrow(ordered.union(near).repartition("chunk").sortWithinPartitions("chunk", "path"), _forest, NODES), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(nodes.where("name IS NOT NULL").groupBy("name", "parent_name", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), "merged")
    parents = merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("merged_parent"))
    whole = nodes.where("name IS NULL").unionByName(merged).join(F.broadcast(parents) if fits_broadcast(parents) else parents, "parent_name", "left")
    return whole.select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
