"""A trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node.  The tree never comes together
in one place:

1. Turns become 16-byte digests, and equal conversations become one sequence.
2. The sorted sequences are dealt into shards by range, so all nodes but those
   that hold a shard's first or last sequence lie in one shard.
3. Each shard packs its sequences into a double array: the child of node s by
   turn c sits in slot BASE[s] + c, and CHECK of that slot names s.  A walk along
   CHECK, deepest nodes first, sums up the subtrees.
4. Nodes that several shards share add up, since each shard counts only what
   starts in it.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.stored import looked_up, stored

TURN = "struct<digest:binary,words:int>"
# Ids of equal conversations are written out in ranges of so many.
IDS_AT_ONCE = 4096
NO_NODE = -1
FREE = -2
# Slots looked at to place the children of a node, and free ones tried among them.
SEARCHED = 1024
TRIES = 64

NODES = ("conversation long, depth long, parent long, n_conversations long, n_children long, n_leaves long, "
         "saved_words long, ends string, key binary, parent_key binary")


def turn_of(role: Column, text: Column) -> Column:
    """What the trie keeps of a turn: a digest of role and text, and the number of words; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    return F.struct(digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))


def gathered_turns(turns: DataFrame, id_column: str, order_column: str, role_column: str, text_column: str) -> DataFrame:
    """Each conversation (id, turns) of a table with a row for each turn.

    Turns are ordered by ``order_column``, null first; of equal ones the order
    of their digests decides.  Rows without an id are left out.  A conversation
    takes some 20 bytes for each turn, however long its texts are.
    """
    turn = F.struct(F.col(order_column).alias("at"), turn_of(F.col(role_column), F.col(text_column)).alias("turn"))
    return (turns.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("id", F.col("turns.turn").alias("turns")))


class DoubleArray:
    """A trie packed into two arrays, from sequences of small whole numbers (``codes``), one after the other."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        size = 2 * len(codes) + 2
        self.base, self.check, self.depth = np.zeros(size, np.int64), np.full(size, FREE), np.zeros(size, np.int64)
        self.check[0] = NO_NODE
        self.first_free, self.end = 1, 1
        # slot of the last turn of each sequence, and of the turn that each position of ``codes`` stands for
        self.last, self.slots = np.zeros(len(lengths), np.int64), np.zeros(len(codes), np.int64)
        going, depth = np.flatnonzero(lengths > 0), 0
        while len(going):
            at = starts[going] + depth
            children, place = np.unique(np.stack([self.last[going], codes[at]]), axis=1, return_inverse=True)
            self.slots[at] = self.last[going] = self._add(*children, depth + 1)[place.ravel()]
            depth += 1
            going = going[lengths[going] > depth]

    def _add(self, parents: np.ndarray, codes: np.ndarray, depth: int) -> np.ndarray:
        """Give each child (parent, code) a slot; children of one parent stand together, with ascending codes."""
        slots = np.empty(len(parents), np.int64)
        edges = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1], [True]]))
        several = np.flatnonzero(np.diff(edges) > 1)
        for k in several:
            part = slice(edges[k], edges[k + 1])
            slots[part] = self._fit(codes[part])
            self.check[slots[part]] = parents[part]
        # an only child fits into any free slot
        single = edges[:-1][np.diff(edges) == 1]
        slots[single] = self._free(len(single))
        self.check[slots[single]] = parents[single]
        self.base[parents] = slots - codes
        self.depth[slots] = depth
        return slots

    def _reserve(self, end: int) -> None:
        """Make room for slots below ``end``."""
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base, self.depth = (np.append(x, np.zeros(more, np.int64)) for x in (self.base, self.depth))
            self.check = np.append(self.check, np.full(more, FREE))
        self.end = max(self.end, end)

    def _free(self, count: int) -> np.ndarray:
        """The first free slots."""
        self._reserve(self.end + count)
        found = self.first_free + np.flatnonzero(self.check[self.first_free:self.end] == FREE)[:count]
        if count:
            self.first_free = int(found[-1]) + 1
        return found

    def _fit(self, codes: np.ndarray) -> np.ndarray:
        """Slots at the distances of ``codes`` that are all free: the first fit among some, or the end of the array."""
        steps = codes - codes[0]
        self._reserve(self.first_free + SEARCHED + int(steps[-1]) + 1)
        free = np.flatnonzero(self.check[self.first_free:self.first_free + SEARCHED] == FREE)
        self.first_free += int(free[0]) if len(free) else SEARCHED
        for start in self.first_free + free[:TRIES] - free[:1]:
            if (self.check[start + steps] == FREE).all():
                return start + steps
        start = self.end
        self._reserve(start + int(steps[-1]) + 1)
        return start + steps

    def up(self, *sums: np.ndarray) -> None:
        """Add to each node what its children hold, deepest nodes first."""
        used = np.flatnonzero(self.depth > 0)
        used = used[np.argsort(-self.depth[used], kind="stable")]
        levels = np.flatnonzero(np.concatenate([[True], np.diff(self.depth[used]) != 0, [True]])) if len(used) else []
        for start, end in zip(levels[:-1], levels[1:]):
            level = used[start:end]
            for values in sums:
                np.add.at(values, self.check[level], values[level])


def _prefix_keys(digests: np.ndarray) -> list[bytes]:
    """A digest for each sequence of first turns, the empty one included."""
    keys = [hashlib.sha256(b"").digest()]
    for digest in digests:
        keys.append(hashlib.sha256(keys[-1] + digest).digest())
    return keys


def _shard_nodes(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard, from its sorted sequences.

    Rows are (shard, turns, n, first, ends, before, after): the last two tell how
    many turns the shard's first sequence shares with the one before it, and the
    last one with the one after it, or -1.  Nodes that other shards hold too come
    with a key.  They count a node only in the shard in which it starts.
    """
    turns = rows.column("turns").combine_chunks()
    lengths = turns.value_lengths().to_numpy()
    digests, words = turns.flatten().flatten()
    codes = digests.dictionary_encode().indices.to_numpy().astype(np.int64)
    trie = DoubleArray(codes, lengths)
    n, first = (rows.column(k).to_numpy() for k in ("n", "first"))
    before, after = (rows.column(k)[0].as_py() for k in ("before", "after"))

    size = len(trie.check)
    count, leaves, saved, children = (np.zeros(size, np.int64) for _ in range(4))
    weight, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    count[trie.last] = n
    trie.up(count)
    weight[trie.slots] = words.to_numpy()
    np.minimum.at(smallest, trie.last, first)
    np.minimum.at(smallest, trie.slots, np.repeat(first, lengths))
    smallest[0] = first.min()
    nodes = np.append(0, np.flatnonzero(trie.depth > 0))

    starts_here = np.zeros(size, bool)
    starts_here[nodes] = True
    ends = np.cumsum(lengths)
    opening = np.append(0, trie.slots[:lengths[0]])
    closing = np.append(0, trie.slots[ends[-1] - lengths[-1]:ends[-1]])
    starts_here[opening[:before + 1]] = False
    inner = nodes[1:]
    np.add.at(children, trie.check[inner[starts_here[inner]]], 1)
    leaves[nodes] = 1
    leaves[trie.check[inner]] = 0
    # where the next shard goes on from the last sequence, that one is no leaf
    if after == lengths[-1]:
        leaves[closing[-1]] = 0
    saved[nodes] = (count[nodes] - starts_here[nodes]) * weight[nodes]
    trie.up(leaves, saved)

    names, own_key = np.full(size, None, object), np.full(size, None, object)
    names[trie.last] = rows.column("ends").to_numpy()
    for path, place, shared in ((opening, slice(0, lengths[0]), before), (closing, slice(ends[-1] - lengths[-1], ends[-1]), after)):
        if shared >= 0:
            own_key[path[:shared + 1]] = _prefix_keys(digests[place].to_pylist()[:shared])
    parents = trie.check[nodes]
    parent_key = np.where(parents == NO_NODE, None, own_key[parents])
    # the smallest member of a parent that other shards hold too isn't known here
    no_parent = (parents == NO_NODE) | np.array([k is not None for k in parent_key])
    return pa.RecordBatch.from_arrays([
        pa.array(smallest[nodes]), pa.array(trie.depth[nodes]), pa.array(smallest[parents], mask=no_parent),
        pa.array(count[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
        pa.array(names[nodes], pa.string()), pa.array(own_key[nodes], pa.binary()), pa.array(parent_key, pa.binary()),
    ], [c.split()[0] for c in NODES.split(", ")])


def _all_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, from rows sorted by shard."""
    shard, waiting = None, []
    for batch in batches:
        of = batch.column("shard").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1], [True]])) if len(of) else []
        for start, end in zip(edges[:-1], edges[1:]):
            if of[start] != shard and waiting:
                yield _shard_nodes(pa.Table.from_batches(waiting))
                waiting = []
            shard = of[start]
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield _shard_nodes(pa.Table.from_batches(waiting))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct sequence once (turns, n, first, ends), from rows (turns, n, first, ids) sorted by turns and first."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([turns, pa.array([n]), pa.array([first]), pa.array([digest.hexdigest()])],
                                          ["turns", "n", "first", "ends"])

    turns = None
    for batch in batches:
        done = []
        for k in range(len(batch)):
            here = batch.column(0).slice(k, 1)
            if turns is None or not here.equals(turns):
                if turns is not None:
                    done.append(row())
                turns, n, first, digest = here, 0, batch.column(2)[k].as_py(), hashlib.sha256()
            digest.update((("," if n else "") + batch.column(3)[k].as_py()).encode())
            n += batch.column(1)[k].as_py()
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if turns is not None:
        yield row()


def distinct_sequences(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Each distinct sequence of turns (shard, turns, n, first, ends), dealt into shards by range.

    ``ends`` is the SHA-256 of the conversations' ids, ascending and joined by
    commas.  Ids are written out range by range, so that even a third of all
    conversations being equal brings no more than text blocks to one task.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    parts = (conversations.groupBy("turns", F.floor(F.col("id") / IDS_AT_ONCE).alias("range"))
             .agg(F.count("*").alias("n"), F.min("id").alias("first"), ids.alias("ids"))
             .select("turns", "n", "first", "ids"))
    dealt = parts.repartitionByRange(shards, "turns") if shards else parts.repartitionByRange("turns")
    return (dealt.sortWithinPartitions("turns", "first")
            .mapInArrow(_merged, f"turns array<{TURN}>, n long, first long, ends string")
            .withColumn("shard", F.spark_partition_id()))


def _shared_turns(a: Column, b: Column) -> Column:
    """How many first turns two different sequences share."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int") - 1


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Every node of the trie of conversations (id, turns), ``turns`` as :func:`turn_of` gives them.

    One row for each distinct sequence of first turns:

    * conversation: the smallest id among its conversations; depth: its turns, 0 for the root
    * parent: the same smallest id for its parent, null for the root
    * n_conversations; n_children; n_leaves: nodes without children among it and those below
    * saved_words: words of each last turn, for it and all nodes below, times the conversations but one
    * ends: SHA-256 of the ids of the conversations that end here, ascending and joined by commas

    Ids are distinct whole numbers.  Conversations without turns, or with null
    for them, end at the root; rows without an id are left out.  Without
    conversations there is no node.
    """
    conversations = conversations.where("id is not null").select(
        F.col("id").cast("long").alias("id"), F.coalesce("turns", F.array().cast(f"array<{TURN}>")).alias("turns"))
    sequences = stored(distinct_sequences(conversations, shards), "turn-sequences")

    # two sequences and then two numbers for each shard, however large it is
    edges = sequences.groupBy("shard").agg(F.min("turns").alias("opening"), F.max("turns").alias("closing"))
    order = Window.orderBy("shard")
    edges = edges.select(
        "shard", F.coalesce(_shared_turns(F.lag("closing").over(order), F.col("opening")), F.lit(-1)).alias("before"),
        F.coalesce(_shared_turns(F.col("closing"), F.lead("opening").over(order)), F.lit(-1)).alias("after"))
    nodes = stored(sequences.join(F.broadcast(edges), "shard").repartition("shard").sortWithinPartitions("shard", "turns")
                   .mapInArrow(_all_shards, NODES), "trie-nodes")

    values = ["conversation", "depth", "n_conversations", "n_children", "n_leaves", "saved_words", "ends"]
    shared = stored(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conversation").alias("conversation"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in values[2:6]], F.max("ends").alias("ends")), "shared-nodes")
    names = shared.select(F.col("key").alias("parent_key"), F.col("conversation").alias("shared_parent"))
    columns = ["parent_key", "parent", *values]
    both = (nodes.where("key is null").select(*columns)
            .union(shared.withColumn("parent", F.lit(None).cast("long")).select(*columns)))
    return looked_up(both, stored(names, "shared-parents"), "parent_key").select(
        "conversation", "depth", F.coalesce("parent", "shared_parent").alias("parent"), *values[2:6],
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"))
