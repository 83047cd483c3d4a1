-- Registered customer ids that never appear on a sale.
SELECT DISTINCT id FROM shopper sh
WHERE NOT EXISTS (SELECT 1 FROM sale s WHERE s.id_customer = sh.id)
