-- Traffic statistics of every connection from the connections before it, by joining each with all of them.
WITH c AS (SELECT DISTINCT flow_id, capture_ts, dst_host, service,
                  coalesce(flag IN ('S0', 'S1', 'S2', 'S3'), false) AS s, coalesce(flag = 'REJ', false) AS r
           FROM conn_records),
n AS (SELECT *, row_number() OVER (PARTITION BY dst_host ORDER BY capture_ts, flow_id) AS k FROM c),
h AS (SELECT a.flow_id, count(*) AS n, avg(b.s::INT) AS s, avg(b.r::INT) AS r,
             avg((a.service IS NOT DISTINCT FROM b.service)::INT) AS same
      FROM n a JOIN n b ON a.dst_host = b.dst_host AND b.k <= a.k AND b.capture_ts >= a.capture_ts - INTERVAL 2 SECOND
      GROUP BY ALL),
v AS (SELECT a.flow_id, count(*) AS n, avg(b.s::INT) AS s, avg(b.r::INT) AS r, avg((a.dst_host <> b.dst_host)::INT) AS other
      FROM n a JOIN n b ON coalesce('=' || a.service, '') = coalesce('=' || b.service, '')
           AND b.capture_ts BETWEEN a.capture_ts - INTERVAL 2 SECOND AND a.capture_ts
           AND (b.capture_ts < a.capture_ts OR b.flow_id <= a.flow_id)
      GROUP BY ALL),
d AS (SELECT a.flow_id, count(*) AS n, avg(b.s::INT) AS s, avg(b.r::INT) AS r,
             count(*) FILTER (a.service IS NOT DISTINCT FROM b.service) AS same
      FROM n a JOIN n b ON a.dst_host = b.dst_host AND b.k BETWEEN a.k - 99 AND a.k
      GROUP BY ALL)
SELECT flow_id, h.n::DOUBLE AS count, v.n::DOUBLE AS srv_count, h.s AS serror_rate, v.s AS srv_serror_rate,
       h.r AS rerror_rate, v.r AS srv_rerror_rate, h.same AS same_srv_rate, v.other AS srv_diff_host_rate,
       d.n::DOUBLE AS dst_host_count, d.same::DOUBLE AS dst_host_srv_count, d.same / d.n AS dst_host_same_srv_rate,
       d.s AS dst_host_serror_rate, d.r AS dst_host_rerror_rate
FROM h JOIN v USING (flow_id) JOIN d USING (flow_id)
