"""Traffic statistics that detectors expect, derived from plain connection logs.

Each connection is described by the connections shortly before it: those to the
same host or with the same service in the last two seconds, and the last
hundred to the same host.  A host under attack may hold a large part of all
rows, so windows work on blocks of a busy host's or a service's connections;
the rows just before a block are lent to it, which keeps its results whole.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How far back "recent" reaches, in microseconds, and how many connections "the last" are.
RECENT = 2_000_000
LAST = 100
# Sizes of blocks: microseconds, and connections of one host.
TIME_BLOCK = 10_000_000
ROW_BLOCK = 100_000

# Connection states: opened but never completed, and refused.
UNANSWERED = ("S0", "S1", "S2", "S3")
REFUSED = "REJ"


def plain_connections(records: DataFrame) -> DataFrame:
    """What the statistics are derived from: flow_id, dst_host, service, moment, unanswered and refused (0 or 1)."""
    return records.select("flow_id", "dst_host", "service", F.unix_micros("capture_ts").alias("moment"),
                          F.coalesce(F.col("flag").isin(*UNANSWERED), F.lit(False)).cast("int").alias("unanswered"),
                          F.coalesce(F.col("flag") == REFUSED, F.lit(False)).cast("int").alias("refused"))


def _block(position: str, width: int) -> Column:
    return F.floor((F.col(position) - F.pmod(F.col(position), F.lit(width))) / F.lit(width))


def _in_blocks(rows: DataFrame, position: str, width: int, reach: int) -> DataFrame:
    """Rows with their ``block`` (own = 1); the next block borrows those at most ``reach`` before it (own = 0)."""
    own = F.struct(_block(position, width).alias("block"), F.lit(1).alias("own"))
    lent = F.struct((_block(position, width) + 1).alias("block"), F.lit(0).alias("own"))
    near_end = F.pmod(F.col(position), F.lit(width)) >= width - reach
    return rows.select("*", F.inline(F.when(near_end, F.array(own, lent)).otherwise(F.array(own))))


def _recent_sums(rows: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Sums over the recent rows with the same keys, up to the row itself.

    Rows of the same moment are ordered by flow_id, which a range of moments
    cannot tell apart; so it is everything so far less what is too old.
    """
    so_far = Window.partitionBy(*keys).orderBy("moment", "flow_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = Window.partitionBy(*keys).orderBy("moment").rangeBetween(Window.unboundedPreceding, -RECENT - 1)
    return rows.select("*", *[(F.sum(c).over(so_far) - F.coalesce(F.sum(c).over(too_old), F.lit(0))).alias(name)
                              for name, c in sums.items()])


def _by_host(rows: DataFrame, keys: list[str], counted: Column) -> DataFrame:
    """Sums over the recent rows with the same keys, and ``place``, the ``counted`` ones so far."""
    so_far = Window.partitionBy(*keys).orderBy("moment", "flow_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"to_host": F.lit(1), "host_unanswered": F.col("unanswered"), "host_refused": F.col("refused")}
    return _recent_sums(rows, keys, sums).withColumn("place", F.sum(counted).over(so_far))


def _last_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sums over the LAST rows with the same keys, up to the row itself; ``number`` counts a host's rows in order."""
    last = Window.partitionBy(*keys).orderBy("moment", "flow_id").rowsBetween(1 - LAST, 0)
    last_of_service = Window.partitionBy(*keys, "service").orderBy("number").rangeBetween(1 - LAST, 0)
    return (rows.withColumn("last_unanswered", F.sum("unanswered").over(last))
            .withColumn("last_refused", F.sum("refused").over(last))
            .withColumn("last_service", F.count(F.lit(1)).over(last_of_service))
            .withColumn("last", F.least("number", F.lit(LAST))))


def _quiet_hosts(connections: DataFrame) -> DataFrame:
    """Statistics by host where one task can take all connections to a host."""
    return _last_sums(_by_host(connections, ["dst_host"], F.lit(1)).withColumnRenamed("place", "number"), ["dst_host"])


def _busy_hosts(connections: DataFrame, time_block: int, row_block: int) -> DataFrame:
    """The same where a host has too many connections for one task: in blocks of time, then of rows."""
    in_time = _by_host(_in_blocks(connections, "moment", time_block, RECENT), ["dst_host", "block"], F.col("own")) \
        .filter("own = 1")
    earlier = Window.partitionBy("dst_host").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (connections.groupBy("dst_host", _block("moment", time_block).alias("block"))
              .agg(F.count(F.lit(1)).alias("size"))
              .select("dst_host", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    numbered = (in_time.join(blocks, ["dst_host", "block"])
                .withColumn("number", F.col("before") + F.col("place")).drop("block", "own", "place", "before"))
    return _last_sums(_in_blocks(numbered, "number", row_block, LAST - 1), ["dst_host", "block"]) \
        .filter("own = 1").drop("block", "own")


def traffic_features(connections: DataFrame, time_block: int = TIME_BLOCK, row_block: int = ROW_BLOCK) -> DataFrame:
    """One row of statistics for each of the :func:`plain_connections`, whose flow_ids must be unique.

    Connections are ordered by time, then flow_id.  Services that are null
    equal each other; connections without a host or a time are left out.
    ``time_block`` must be at least RECENT and ``row_block`` at least LAST.

    All connections to a host go to one task, except for busy hosts, with more
    than ``row_block`` connections.  Their list is short enough to be sent to
    every task, as each takes so many rows.  The table is read several times.
    """
    connections = connections.dropna(subset=["dst_host", "moment"])
    busy = F.broadcast(connections.groupBy("dst_host").agg(F.count(F.lit(1)).alias("size"))
                       .filter(F.col("size") > row_block).select("dst_host"))
    by_host = _quiet_hosts(connections.join(busy, "dst_host", "left_anti")) \
        .unionByName(_busy_hosts(connections.join(busy, "dst_host", "left_semi"), time_block, row_block)) \
        .drop("number")
    by_service = _recent_sums(_in_blocks(by_host, "moment", time_block, RECENT), ["service", "block", "dst_host"],
                              {"to_host_service": F.lit(1)})
    done = _recent_sums(by_service, ["service", "block"],
                        {"of_service": F.lit(1), "service_unanswered": F.col("unanswered"),
                         "service_refused": F.col("refused")}).filter("own = 1")
    result = {
        "count": F.col("to_host"), "srv_count": F.col("of_service"),
        "serror_rate": F.col("host_unanswered") / F.col("to_host"),
        "srv_serror_rate": F.col("service_unanswered") / F.col("of_service"),
        "rerror_rate": F.col("host_refused") / F.col("to_host"),
        "srv_rerror_rate": F.col("service_refused") / F.col("of_service"),
        "same_srv_rate": F.col("to_host_service") / F.col("to_host"),
        "srv_diff_host_rate": (F.col("of_service") - F.col("to_host_service")) / F.col("of_service"),
        "dst_host_count": F.col("last"), "dst_host_srv_count": F.col("last_service"),
        "dst_host_same_srv_rate": F.col("last_service") / F.col("last"),
        "dst_host_serror_rate": F.col("last_unanswered") / F.col("last"),
        "dst_host_rerror_rate": F.col("last_refused") / F.col("last"),
    }
    return done.select("flow_id", *[c.cast("double").alias(name) for name, c in result.items()])
