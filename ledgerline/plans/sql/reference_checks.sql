-- Broken references between the extracts and over-long strings; every row counts, repeats included.
SELECT 'FK_ORPHAN' AS check_name, 'order_lines' AS table_name, 'order_id' AS column_name,
       (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)) AS violations
UNION ALL SELECT 'FK_ORPHAN', 'order_headers', 'cust_id',
       (SELECT count(*) FROM order_headers h WHERE h.cust_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM crm_accounts c WHERE c.account_id = h.cust_id)
          AND NOT EXISTS (SELECT 1 FROM erp_customers e WHERE e.kunnr = h.cust_id))
UNION ALL SELECT 'FK_ORPHAN', 'order_lines', 'sku',
       (SELECT count(*) FROM order_lines l WHERE l.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_code = l.sku))
UNION ALL SELECT 'FK_NULL', 'order_headers', 'cust_id', (SELECT count(*) FROM order_headers WHERE cust_id IS NULL)
UNION ALL SELECT 'FK_NULL', 'order_lines', 'sku', (SELECT count(*) FROM order_lines WHERE sku IS NULL)
UNION ALL SELECT 'TOO_LONG', 'crm_accounts', 'name', (SELECT count(*) FROM crm_accounts WHERE length(name) > 200)
UNION ALL SELECT 'TOO_LONG', 'crm_accounts', 'email', (SELECT count(*) FROM crm_accounts WHERE length(email) > 200)
UNION ALL SELECT 'TOO_LONG', 'crm_accounts', 'phone', (SELECT count(*) FROM crm_accounts WHERE length(phone) > 20)
UNION ALL SELECT 'TOO_LONG', 'crm_accounts', 'address', (SELECT count(*) FROM crm_accounts WHERE length(address) > 500)
UNION ALL SELECT 'TOO_LONG', 'crm_accounts', 'postal_code', (SELECT count(*) FROM crm_accounts WHERE length(postal_code) > 20)
UNION ALL SELECT 'TOO_LONG', 'erp_customers', 'kunnm', (SELECT count(*) FROM erp_customers WHERE length(kunnm) > 200)
UNION ALL SELECT 'TOO_LONG', 'erp_customers', 'smtp_addr', (SELECT count(*) FROM erp_customers WHERE length(smtp_addr) > 200)
UNION ALL SELECT 'TOO_LONG', 'erp_customers', 'telf1', (SELECT count(*) FROM erp_customers WHERE length(telf1) > 20)
UNION ALL SELECT 'TOO_LONG', 'erp_customers', 'stras', (SELECT count(*) FROM erp_customers WHERE length(stras) > 500)
UNION ALL SELECT 'TOO_LONG', 'product_master', 'product_description', (SELECT count(*) FROM product_master WHERE length(product_description) > 300)
