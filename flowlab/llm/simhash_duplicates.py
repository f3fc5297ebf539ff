"""Groups of texts with nearly equal SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of a text's three-word
shingles.  Fingerprints link if they differ in at most three bits.  The search
is exact and compares tiles of fingerprints with each other:

1. Equal fingerprints become one node, so copies cost nothing further.
2. Nodes are grouped by the number of bits set in each quarter.  Changing a bit
   changes one of these four counts by one, so only tiles whose counts differ by
   three or less in all can hold a link; all other pairs of tiles are skipped.
3. Large groups are cut into tiles of about a thousand nodes.  Each tile stays in
   one place, which the tiles close enough visit.
4. A visit gives the links of a spanning forest, not every pair of
   nodes, which leaves the groups as they are.
"""
from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flowlab.llm.components import connected_components
from flowlab.llm.stored import looked_up, stored

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
# Fingerprints link if at most so many bits differ.
RADIUS = 3
# Fingerprints in a tile, on average, and how many others meet it at a time.
TILE = 1024
ROWS_AT_ONCE = 256

QUARTERS = 4
# The bit counts of the quarters are the digits of a group's number.  A count of 0 to 16 plus
# this offset stays a digit when up to three are added or taken away.
DIGIT = 32
OFFSET = 4


def fingerprint(text: str | None) -> int:
    """64 bits of which each is set if it is set in over half of the shingles' hashes.

    Words are cut at ASCII white space and A-Z are lower-cased.  Repeated
    shingles count each time.  A text of fewer than three words is one shingle;
    one without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text, as a signed 64-bit integer."""
    found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
    return pa.array(found.view(np.int64))


def _group_of(value: Column) -> Column:
    """Number of the group of fingerprints with the same bit counts."""
    group = F.lit(0)
    for k in range(QUARTERS):
        quarter = F.shiftrightunsigned(value, 16 * k).bitwiseAND(0xFFFF)
        group = group * DIGIT + F.bit_count(quarter) + OFFSET
    return group


def _steps() -> list[int]:
    """What to add to a group's number to get those close enough to hold links, each pair of groups once."""
    near = [d for d in product(range(-RADIUS, RADIUS + 1), repeat=QUARTERS) if sum(map(abs, d)) <= RADIUS]
    return [sum(x * DIGIT ** (QUARTERS - 1 - k) for k, x in enumerate(d)) for d in near if d >= (0,) * QUARTERS]


def tile_forest(tile: np.ndarray, others: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join a tile's fingerprints with others as all links between them would.

    ``own`` marks those of the others that are the tile's own ones over again.
    """
    nodes = np.concatenate([tile, others])
    group = np.arange(len(nodes))
    for start in range(0, len(others), ROWS_AT_ONCE):
        stop = start + ROWS_AT_ONCE
        close = np.bitwise_count(others[start:stop, None] ^ tile[None, :]) <= RADIUS
        # every fingerprint is close to itself
        for k in np.flatnonzero(close.sum(axis=1) > own[start:stop]):
            met = np.unique(group[np.append(np.flatnonzero(close[k]), len(tile) + start + k)])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    moved = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[moved], nodes[group[moved]]


def _tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from rows (place, is_visitor, is_own, members), sorted so that each tile comes before its visitors."""
    place, tile = None, None
    for batch in batches:
        of, visits, own = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        members = batch.column(3)
        edges = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | ~visits[1:], [True]]))
        links = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
        for start, end in zip(edges[:-1], edges[1:]):
            if not visits[start]:
                place, tile = of[start], members[start].values.to_numpy().view(np.uint64)
                start += 1
            if start < end and of[start] == place:
                part = members.slice(start, end - start)
                others = part.flatten().to_numpy().view(np.uint64)
                links.append(tile_forest(tile, others, np.repeat(own[start:end], part.value_lengths().to_numpy())))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within reach of each other; ``nodes`` has distinct ones (fingerprint)."""
    grouped = nodes.select("fingerprint", _group_of(F.col("fingerprint")).alias("group"))
    # at most 17 ** 4 groups
    groups = stored(grouped.groupBy("group").agg(F.ceil(F.count("*") / TILE).cast("long").alias("n_tiles")),
                    "fingerprint-groups")
    tiles = stored(grouped.join(F.broadcast(groups), "group")
                   .groupBy("group", F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile"))
                   .agg(F.collect_list("fingerprint").alias("members")), "fingerprint-tiles")
    steps = F.array(*[F.lit(s) for s in _steps()])
    near = (groups.select("group", F.explode(F.transform(steps, lambda s: F.col("group") + s)).alias("other"))
            .join(F.broadcast(groups.withColumnRenamed("group", "other")), "other"))
    # each tile visits every tile of the groups near its own; within its group it visits itself and the later ones
    place = F.struct("group", "tile")
    visitors = (tiles.join(F.broadcast(near), "group")
                .select("group", "tile", "members", "other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("at"))
                .where("group != other or tile <= at")
                .select(F.struct(F.col("other").alias("group"), F.col("at").alias("tile")).alias("place"),
                        F.lit(True).alias("is_visitor"), F.expr("group = other and tile = at").alias("is_own"), "members"))
    hosts = tiles.select(place.alias("place"), F.lit(False).alias("is_visitor"), F.lit(False).alias("is_own"), "members")
    return (hosts.union(visitors).withColumn("place", F.col("place.group") * (1 << 40) + F.col("place.tile"))
            .repartition("place").sortWithinPartitions("place", "is_visitor").mapInArrow(_tile_links, "a long, b long"))


def simhash_groups(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Fingerprint and group of each text (id, fingerprint, component); a group is named by its smallest id.

    One row comes back for every input row.  Texts that are null or hold no word
    have the fingerprint 0 and are linked like any other.  Rows without an id
    link nothing and have no group; rows that share an id are in one group only
    if their texts are linked.  An empty table gives an empty result.
    """
    marked = stored(texts.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column)).alias("fingerprint")),
                    "fingerprints")
    nodes = stored(marked.where("id is not null").groupBy("fingerprint")
                   .agg(F.min("id").alias("first"), F.count("*").alias("copies")), "fingerprint-nodes")
    linked = stored(connected_components(fingerprint_links(nodes.select("fingerprint"))), "fingerprint-components")
    # a fingerprint of one text only that links to no other leaves the text's own id as its group
    members = (nodes.join(linked, F.col("fingerprint") == F.col("node"), "left").where("copies > 1 or node is not null")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    named = members.groupBy("root").agg(F.min("first").alias("component"))
    named = stored(members.join(named, "root").select("fingerprint", "component"), "fingerprint-names")
    return looked_up(marked, named, "fingerprint").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
