SELECT o_orderkey AS orderId, 'CREATED' AS eventType, o_custkey AS userId,
       try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS total,
       (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey)::INTEGER AS itemCount,
       CASE WHEN o_orderdate IS NOT NULL THEN [
           year(o_orderdate), month(o_orderdate), day(o_orderdate),
           hour(o_orderdate), minute(o_orderdate), second(o_orderdate),
           microsecond(o_orderdate) % 1000000 * 1000
       ]::INTEGER[] END AS createdAt
FROM orders
