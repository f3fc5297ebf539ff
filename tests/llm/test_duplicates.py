"""Exact and near duplicates, repeated lines and components against brute-force versions."""
import hashlib
import random
import re
from collections import defaultdict

import pytest

from flowlab.llm import near_duplicates
from flowlab.llm.components import connected_components
from flowlab.llm.exact_duplicates import exact_duplicate_groups
from flowlab.llm.near_duplicates import near_duplicate_groups
from flowlab.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reachable(nodes, links) -> dict:
    """The smallest node that each one reaches, by repeated passes."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def varied_texts() -> list[tuple[int, str]]:
    """Made-up texts in which some are changed copies of others, by a little or a lot."""
    choose = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = choose.choices(words, k=choose.choice([4, 6, 40, 150]))
        for _ in range(choose.randint(1, 9)):
            text = [choose.choice(words) if choose.random() < 0.01 * (group % 5) else w for w in base]
            rows.append((len(rows) * 7 % 101, choose.choice([" ", "\n", " \t"]).join(text)))
    return rows


def test_components_of_chains_stars_and_cycles(spark):
    choose = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(5, i) for i in range(6, 30)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    links += [(choose.randint(300, 360), choose.randint(300, 360)) for _ in range(40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert got == smallest_reachable({n for link in linked for n in link}, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def near_duplicates_by_brute_force(rows) -> dict:
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[key] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                     else {tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    return {k: (len(sets[k]), label[k]) for k in sets}


def test_near_duplicates_equal_brute_force(spark):
    rows = varied_texts() + [(500, None), (501, ""), (502, "A b"), (503, "a B"), (504, " \n ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicate_groups(frame, "doc_id", "text").collect()}
    assert got == near_duplicates_by_brute_force(rows)


@pytest.mark.parametrize("size", [2, 3])
def test_near_duplicates_in_small_blocks_and_parcels(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", size)
    monkeypatch.setattr(near_duplicates, "PARCEL", size)
    choose = random.Random(size)
    base = [f"w{i}" for i in range(120)]
    # a large group and texts at its border, of which some are linked to few members only
    rows = []
    for i in range(70):
        text, start = list(base), choose.randrange(90)
        for k in range(start, start + choose.choice([1, 4, 9, 15, 17, 19, 21, 30])):
            text[k % 120] = f"v{choose.randrange(3)}"
        rows.append((i * 31 % 101, " ".join(text)))
    frame = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string").repartition(4)
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicate_groups(frame, "doc_id", "text").collect()}
    assert got.pop(None)[1] is None
    expected = near_duplicates_by_brute_force(rows)
    assert got == expected and len({c for _, c in expected.values()}) > 1


def test_near_duplicates_are_found_where_signatures_agree_less_than_the_texts(spark):
    choose = random.Random(1379)  # the signatures of these two texts agree in 64%, their shingles in 76%
    words = [f"w{choose.randrange(10**6)}" for _ in range(150)]
    changed = words[:-20] + [f"v{choose.randrange(10**6)}" for _ in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(changed))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.id: r.component for r in got} == {1: 1, 2: 1}


def test_near_duplicates_take_odd_rows(odd_documents):
    rows = near_duplicate_groups(odd_documents, "doc_id", "text").collect()
    assert len(rows) == odd_documents.count()
    assert {(r.id, r.component) for r in rows if r.id in (0, 1, 2, 5)} == {(0, 0), (1, 1), (2, 2), (5, 5)}
    assert near_duplicate_groups(odd_documents.limit(0), "doc_id", "text").collect() == []


def test_equal_texts_keep_the_longest_then_the_first(spark):
    rows = [(4, "a b"), (3, "ab"), (2, "a  b"), (9, "\ta\nb "), (1, "a  b"), (7, None), (6, " "), (8, "A b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.keep_id, r.group_size) for r in exact_duplicate_groups(frame, "doc_id", "text").collect()}
    assert got == {4: (9, 5), 3: (9, 5), 2: (9, 5), 9: (9, 5), 1: (9, 5), 7: (6, 2), 6: (6, 2), 8: (8, 1)}


def test_exact_duplicates_take_odd_rows(odd_documents):
    rows = exact_duplicate_groups(odd_documents, "doc_id", "text").collect()
    assert len(rows) == odd_documents.count()
    empty = hashlib.sha256(b"").digest()
    assert {r.id for r in rows if bytes(r.digest) == empty} == {0, 1, 2, 5}
    assert exact_duplicate_groups(odd_documents.limit(0), "doc_id", "text").collect() == []


def lines_by_brute_force(rows) -> dict:
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE_SPACE).translate(LOWER)].add(key)
    left = {}
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(WHITE_SPACE).translate(LOWER)) < 10 or min(holders[k]) == key]
        left[key] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return left


def test_repeated_lines_stay_in_the_first_document_only(spark):
    choose = random.Random(2)
    lines = ["", "short", "a line of its own", " A LINE of its own\t", "exactly 10", "nine char", "Überlänge ä", "überlänge ä"]
    lines += [f"made-up line {i}" for i in range(30)]
    rows = [(i * 13 % 97, "\n".join(choose.choices(lines, k=choose.randint(1, 12)))) for i in range(60)]
    rows += [(200, None), (201, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.document.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(frame, "doc_id", "text").collect()}
    assert got == lines_by_brute_force(rows)


def test_repeated_lines_take_odd_rows(odd_documents):
    rows = drop_repeated_lines(odd_documents, "doc_id", "text").collect()
    assert len(rows) == odd_documents.count()
    assert all(r.text == (r.document.text or "") for r in rows)  # no long line is shared
    assert drop_repeated_lines(odd_documents.limit(0), "doc_id", "text").collect() == []
