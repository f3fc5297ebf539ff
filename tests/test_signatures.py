"""Attack signatures against a search through all combinations of traits."""
import random
from itertools import combinations

from flowlab.operators.signatures import attack_signatures
from flowlab.plans import detection


def _search(rows, share, precision):
    attacks = sum(a for _, a in rows)
    names = sorted({t for traits, _ in rows for t in traits})
    found = {}
    for size in range(1, len(names) + 1):
        for combo in combinations(names, size):
            if any(set(f) <= set(combo) for f in found):
                continue
            hits = [a for traits, a in rows if set(combo) <= set(traits)]
            if sum(hits) and sum(hits) * 100 >= attacks * share and sum(hits) * 100 >= len(hits) * precision:
                found[combo] = (len(hits), sum(hits), sum(hits) / len(hits))
    return found


def test_signatures_match_a_full_search(spark, tmp_path):
    rnd = random.Random(2)
    rows = []
    for _ in range(600):  # made-up flows: attacks show b with d, or a with c and e, more often than others
        traits = sorted(t for t in "abcdefg" if rnd.random() < 0.45)
        telling = {"b", "d"} <= set(traits) or {"a", "c", "e"} <= set(traits)
        rows.append((traits, rnd.random() < (0.97 if telling else 0.2)))
    rows.append(([], True))
    flows = spark.createDataFrame(rows, "traits array<string>, is_attack boolean")
    for share, precision in ((1, 95), (5, 80), (1, 100)):
        got = attack_signatures(flows, str(tmp_path / f"{share}-{precision}"), share, precision).collect()
        expected = _search(rows, share, precision)
        assert expected and max(map(len, expected)) > 1
        assert {tuple(r["traits"]): (r["flows"], r["attacks"], r["precision"]) for r in got} == expected
        assert len(got) == len(expected)


def test_no_attacks_no_signatures(spark, tmp_path):
    flows = spark.createDataFrame([(["a"], False), ([], False)], "traits array<string>, is_attack boolean")
    assert attack_signatures(flows, str(tmp_path / "normal")).collect() == []
    assert attack_signatures(flows.limit(0), str(tmp_path / "empty")).collect() == []


def test_signatures_of_captured_flows(spark, data_root):
    rows = detection.attack_signatures(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(r["precision"] >= 0.95 and r["traits"] == sorted(r["traits"]) for r in rows)
