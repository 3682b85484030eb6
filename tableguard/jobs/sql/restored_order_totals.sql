SELECT o_orderstatus, count(*) AS n_orders,
    sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS total_price
FROM orders
GROUP BY o_orderstatus
