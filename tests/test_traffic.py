"""Derived traffic statistics in many small blocks against a plain search through all rows before each one."""
import random

from flowlab.operators import traffic

SCHEMA = "flow_id long, dst_host string, service string, moment long, unanswered int, refused int"


def test_small_blocks_match_a_plain_search(spark):
    rnd = random.Random(5)
    # made-up connections: a flooded host, another busy one and quiet ones, equal moments, missing services, times before 1970
    rows = [(i, "a" if rnd.random() < 0.7 else rnd.choice("bbbcde"), rnd.choice(["http", "smtp", None]),
             rnd.randrange(-40, 160) * 500_000, rnd.randint(0, 1), rnd.randint(0, 1)) for i in range(1_200)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["flow_id"]: r for r in traffic.traffic_features(table, time_block=2_500_000, row_block=130).collect()}
    assert len(got) == len(rows)
    rows.sort(key=lambda r: (r[3], r[0]))
    for i, c in enumerate(rows):
        before = rows[:i + 1]
        recent = [r for r in before if r[3] >= c[3] - 2_000_000]
        host = [r for r in recent if r[1] == c[1]]
        service = [r for r in recent if r[2] == c[2]]
        last = [r for r in before if r[1] == c[1]][-100:]

        def share(group, test):
            return sum(1 for r in group if test(r)) / len(group)

        def same(r):
            return r[2] == c[2]

        expected = (len(host), len(service), share(host, lambda r: r[4]), share(service, lambda r: r[4]),
                    share(host, lambda r: r[5]), share(service, lambda r: r[5]), share(host, same),
                    share(service, lambda r: r[1] != c[1]), len(last), sum(map(same, last)), share(last, same),
                    share(last, lambda r: r[4]), share(last, lambda r: r[5]))
        assert tuple(got[c[0]])[1:] == expected, c


def test_only_busy_hosts_are_cut_into_blocks(spark, monkeypatch):
    # made-up connections, far apart in time, and one without a host
    rows = [(i, "a" if i % 3 else "b", "http", i * 30_000_000, i % 2, 0) for i in range(300)] + [(300, None, "http", 0, 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    in_blocks, cut = traffic._in_blocks, []

    def counted(rows, position, width, reach):
        if position == "number":
            cut.append(rows.count())
        return in_blocks(rows, position, width, reach)

    monkeypatch.setattr(traffic, "_in_blocks", counted)
    results = [sorted(traffic.traffic_features(table, row_block=size).collect()) for size in (traffic.ROW_BLOCK, 100)]
    assert cut == [0, 200]
    assert results[0] == results[1]
    assert [r["flow_id"] for r in results[0]] == list(range(300))
