"""Fingerprints and their groups against brute-force versions."""
import random
import re

import numpy as np
import pytest
import xxhash

from flowlab.llm import jobs, simhash_duplicates
from flowlab.llm.simhash_duplicates import fingerprint, fingerprint_links, simhash_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint_by_brute_force(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints: dict) -> dict:
    """The smallest id that each id reaches over fingerprints at most three bits apart."""
    group = {k: k for k in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprints_and_groups_equal_brute_force(spark):
    choose = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a B"), (905, "x")]
    for base in range(25):
        words = [f"Word{choose.randrange(3000)}" for _ in range(choose.choice([3, 30, 300]))]
        for _ in range(choose.randint(1, 6)):
            words[choose.randrange(len(words))] = "other"
            rows.append((len(rows) * 37 % 701, choose.choice([" ", "\t\n"]).join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.fingerprint % 2**64, r.component) for r in simhash_groups(frame, "doc_id", "text").collect()}
    prints = {k: fingerprint_by_brute_force(text) for k, text in rows}
    groups = groups_by_brute_force(prints)
    assert got == {k: (prints[k], groups[k]) for k in prints}
    assert len(set(groups.values())) < len(rows) - 10


@pytest.mark.parametrize("tile", [3, 1024])
def test_links_join_what_is_close_in_tiles_of_any_size(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash_duplicates, "TILE", tile)
    choose = random.Random(tile)
    values = {0, 2**64 - 1}
    for _ in range(40):  # chains of values one to four bits apart, and a dense cluster
        value = choose.getrandbits(64)
        for _ in range(8):
            for _ in range(choose.randint(1, 4)):
                value ^= 1 << choose.randrange(64)
            values.add(value)
    values |= {12345 ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    expected = groups_by_brute_force({v: v for v in values})
    group = {v: v for v in values}
    for _ in range(len(values)):
        before = dict(group)
        for a, b in links:
            a, b = a % 2**64, b % 2**64
            assert expected[a] == expected[b]
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert group == expected


def test_simhash_takes_odd_rows(odd_documents):
    rows = simhash_groups(odd_documents, "doc_id", "text").collect()
    assert len(rows) == odd_documents.count()
    assert {r.component for r in rows if r.id in (0, 1, 2, 5)} == {0} and {r.component for r in rows if r.id is None} == {None}
    assert simhash_groups(odd_documents.limit(0), "doc_id", "text").collect() == []


def test_long_text_fingerprint():
    text = "lorem ipsum Dolor " * 50_000
    assert fingerprint(text) == fingerprint_by_brute_force(text)


def test_document_job_writes_hexadecimal_fingerprints(spark, tmp_path):
    spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_fingerprint_groups(spark, str(tmp_path))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert {tuple(r) for r in got.collect()} == {(1, f"{fingerprint_by_brute_force('a b c'):016x}", 1), (2, "0" * 16, 2)}
