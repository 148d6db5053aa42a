WITH priced AS (
  SELECT doc_id, line_no, product, price FROM <<typed_invoice_lines>> WHERE product IS NOT NULL AND price > 0
), medians AS (
  SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS line_count
  FROM priced
  GROUP BY product
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product)
WHERE line_count >= 5 AND (price >= 5 * median_price OR 5 * price <= median_price)
