-- uses: normalize_orders
SELECT * FROM normalize_orders
