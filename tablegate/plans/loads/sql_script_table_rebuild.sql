SELECT o_custkey, o_orderstatus, count(*) AS order_count, sum(o_totalprice) AS total_price
FROM orders WHERE o_orderstatus IN ('F', 'O') GROUP BY ALL
