"""Groups of nearly equal texts, found by min-max hashing.

A text is the set of its five-word shingles.  Under each of 128 random orders
both the smallest and the largest shingle are kept, so 128 hash evaluations give
a signature of 256 values.  Texts that agree in a band of four values are
compared:

1. Texts with equal shingle sets are represented by the one with the smallest id.
2. In each bucket of a band every text is compared with one central text, which
   joins most of a large group at a cost in proportion to its size.
3. Texts of a bucket that are still apart are compared by signature in blocks.
   A text that looks close enough to some member of another group visits that
   whole group, whose shingles lie together in parcels.
4. A link counts only if the full shingle sets confirm it.  One for each parcel
   is enough to join a visitor to the group, so no row stands for a pair.

Two texts of similarity 0.75 miss each other in all 32 bands once in 190,000
times, and their signatures look too different once in 540,000 times.  Together
that loses one such link in 140,000, and fewer between closer texts.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from flowlab.llm.components import connected_components
from flowlab.llm.stored import rows_with, stored

SHINGLE_WORDS = 5
# Texts are linked if 100 * shared shingles >= 75 * all their shingles.
SIMILAR_PERCENT = 75
ORDERS = 128
BANDS = 32
BAND_BYTES = 4 * 4
# Signatures agree in the share of values that the sets have in common, give or take 0.03;
# pairs below this share are not looked at further.  It lies almost five times that below
# the similarity asked for, so that chance hardly ever hides a link.
LEAST_ESTIMATE = 0.62
# Buckets are compared in blocks of about so many texts.
BLOCK = 4096
# Members of a group whose shingles are held together.
PARCEL = 256

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, ORDERS, np.uint64)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 300_000 and len(word) < 64:
            self[word] = value
        return value


_word_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are cut at ASCII white space and A-Z are lower-cased.  A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    h = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = h[:n] * _PLACES[0]
    for k in range(1, SHINGLE_WORDS):
        mixed += h[k:k + n] * _PLACES[k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest and the largest shingle under each order, as 32-bit values side by side."""
    low = np.full(ORDERS, np.iinfo(np.uint64).max)
    high = np.zeros(ORDERS, np.uint64)
    for start in range(0, len(found), 2048):
        ranks = found[start:start + 2048] * _FACTORS[:, None] + _OFFSETS[:, None]
        np.minimum(low, ranks.min(axis=1), out=low)
        np.maximum(high, ranks.max(axis=1), out=high)
    return (np.stack([low, high], axis=1).ravel() >> np.uint64(32)).astype(np.uint32)


def sketches(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Number of shingles, digest of the shingle set and signature of each text (id, n_shingles, digest, signature)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for t in batch.column(1):
                found = shingles(t.as_py())
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
            ], ["id", "n_shingles", "digest", "signature"])
        _word_hashes.clear()  # idle workers keep what they hold

    kind = texts.schema[id_column].dataType.simpleString()
    return texts.select(id_column, text_column).mapInArrow(
        sketch, f"id {kind}, n_shingles long, digest binary, signature binary")


@lru_cache(maxsize=64)
def _recent_shingles(text: str) -> np.ndarray:
    return shingles(text)


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts share enough of their shingles."""
    found = []
    for a, b in zip(left, right, strict=True):
        a, b = _recent_shingles(a.as_py()), _recent_shingles(b.as_py())
        shared = len(a) + len(b) - len(np.union1d(a, b))
        found.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full texts are similar; ``texts`` has id and text."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    needed = rows_with(texts, ids, "id")
    return (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(_similar("text_a", "text_b")).select("a", "b"))


def _agreement(pairs: DataFrame, leaders: DataFrame) -> DataFrame:
    """The pairs whose signatures agree well enough."""
    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        values = [np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(len(x), 2 * ORDERS) for x in (left, right)]
        return pa.array((values[0] == values[1]).mean(axis=1) >= LEAST_ESTIMATE)

    side = leaders.select("id", "signature")
    return (pairs.join(side.select(F.col("id").alias("a"), F.col("signature").alias("of_a")), "a")
            .join(side.select(F.col("id").alias("b"), F.col("signature").alias("of_b")), "b")
            .where(close("of_a", "of_b")).select("a", "b"))


def _close_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and the other components in which they have a close signature (id, component), from rows sorted by block.

    Rows are (block, id, component, side, signature).  In a block with two
    sides only texts across them are compared.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        component, side = (rows.column(k).to_numpy() for k in ("component", "side"))
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(len(rows), -1)
        names, place, sizes = np.unique(component, return_inverse=True, return_counts=True)
        two_sided = side.min() != side.max()
        largest = place == sizes.argmax()
        visits = []
        for k in np.flatnonzero(~largest):
            # each two once: with the largest component from the outside, among the others by position
            others = np.flatnonzero((place != place[k]) & (largest | (np.arange(len(rows)) > k)))
            if two_sided:
                others = others[side[others] != side[k]]
            near = np.unique(place[others[(values[others] == values[k]).mean(axis=1) >= LEAST_ESTIMATE]])
            visits.append(np.stack([np.full(len(near), k), near]))
        found = np.concatenate(visits, axis=1) if visits else np.empty((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([rows.column("id").combine_chunks().take(pa.array(found[0])),
                                           pa.array(names[found[1]], rows.schema.field("component").type)], ["id", "component"])

    waiting: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        block = rows.column("block").to_numpy()
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.empty(0, int)
        for start, end in zip(starts[:-1], starts[1:]):
            yield compare(rows.slice(start, end - start))
        waiting = rows.slice(starts[-1]) if len(starts) else None
    if waiting is not None:
        yield compare(waiting)


class _Parcel:
    """The shingles of some members of a group, each with its owner."""

    def __init__(self, ids: list, texts: list[str]):
        found = [shingles(t) for t in texts]
        together = np.concatenate(found)
        order = np.argsort(together)
        self.ids, self.sizes = ids, np.array([len(x) for x in found])
        self.shingles, self.owners = together[order], np.repeat(np.arange(len(ids)), self.sizes)[order]

    def similar(self, text: str) -> object | None:
        """The id of a member that shares enough of its shingles with a text."""
        own = _recent_shingles(text)
        first, last = (np.searchsorted(self.shingles, own, side) for side in ("left", "right"))
        # positions of all equal shingles, run by run
        runs = last - first
        at = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.ids))
        linked = np.flatnonzero(100 * shared >= SIMILAR_PERCENT * (len(own) + self.sizes - shared))
        return self.ids[linked[0]] if len(linked) else None


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of visitors with a member, from rows (place, visits, id, text) with the members of each place first."""
    place, ids, texts, parcel = None, [], [], None
    for batch in batches:
        a, b = [], []
        for at, visits, key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if at != place:
                place, ids, texts, parcel = at, [], [], None
            if not visits:
                ids.append(key)
                texts.append(text)
                continue
            if not ids:  # no member was dealt into this parcel
                continue
            if parcel is None:
                parcel, texts = _Parcel(ids, texts), []
            if (met := parcel.similar(text)) is not None:
                a.append(key)
                b.append(met)
        kind = batch.schema.field("id").type
        yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])


def _visited(visits: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between visitors and the groups that they visit, at most one for each parcel of a group.

    ``visits`` has (id, component) and ``groups`` the component of every text's representative (id, component).
    """
    visits = stored(visits.distinct(), "visits")
    hosts = stored(groups.join(visits.select("component").distinct(), "component", "left_semi"), "hosts")
    parcels = hosts.groupBy("component").agg(F.ceil(F.count("*") / PARCEL).cast("int").alias("parcels"))
    needed = rows_with(texts, visits.select("id").union(hosts.select("id")).distinct(), "id")
    members = hosts.join(parcels, "component").select(
        "id", F.xxhash64("component", F.pmod(F.xxhash64("id"), F.col("parcels")).cast("int")).alias("place"),
        F.lit(False).alias("visits"))
    guests = visits.join(parcels, "component").withColumn(
        "parcel", F.explode(F.sequence(F.lit(0), F.col("parcels") - 1))).select(
        "id", F.xxhash64("component", "parcel").alias("place"), F.lit(True).alias("visits"))
    kind = needed.schema["id"].dataType.simpleString()
    return (members.union(guests).join(needed, "id").select("place", "visits", "id", "text")
            .repartition("place").sortWithinPartitions("place", "visits").mapInArrow(_visit, f"a {kind}, b {kind}"))


def _still_apart(members: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts (id) that share a bucket with a close one of another group (component)."""
    placed = members.join(groups, "id").select("bucket", "id", "component")
    mixed = (placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("first"),
                                          F.max("component").alias("last")).where("first != last")
             .select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")))
    # each part of a bucket meets every other part in a block of its own
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (placed.join(mixed, "bucket").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .join(leaders.select("id", "signature"), "id")
           .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                   "id", "component", (F.col("part") > F.col("other")).cast("int").alias("side"), "signature"))
    kind = leaders.schema["id"].dataType.simpleString()
    return (met.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_close_groups, f"id {kind}, component {kind}"))


def near_duplicate_groups(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The group of each text (id, n_shingles, component), named by its smallest id.

    One row comes back for every input row.  Texts that are null or hold no
    word are alone in their group.  Rows without an id are in none and have null
    for it.  Rows that share an id count as one text.
    """
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = stored(sketches(texts, "id", "text"), "sketches")
    usable = sketched.where("digest is not null and id is not null")
    leaders = stored(usable.groupBy("digest").agg(F.min(F.struct("id", "signature")).alias("leader"))
                     .select("digest", "leader.*"), "leaders")

    bands = leaders.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.struct(k.alias("band"), F.xxhash64(k, F.substring("signature", k * BAND_BYTES + 1, F.lit(BAND_BYTES)))
                           .alias("bucket")))).alias("b")).select("id", "b.*")
    # the central text differs between bands, lest one odd text stand in the middle everywhere
    buckets = (bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64(F.col("band") % 8, "id"), "id"))["id"].alias("centre"))
        .where("size > 1"))
    members = stored(bands.join(buckets, "bucket"), "buckets")

    spokes = members.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    links = stored(_confirmed(_agreement(spokes.distinct(), leaders), texts), "links")
    component = connected_components(links)
    groups = stored(leaders.select("id").join(component, F.col("id") == F.col("node"), "left")
                    .select("id", F.coalesce("component", "id").alias("component")), "groups")
    more = _visited(_still_apart(members.select("bucket", "id"), leaders, groups), groups, texts)
    component = connected_components(stored(links.union(more), "links"))

    named = (leaders.select("digest", "id").join(component, F.col("id") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "id").alias("component")))
    return (sketched.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))
