-- Each distinct product category spelling and its standard category.
SELECT product_category,
       CASE
         WHEN upper(trim(product_category)) IN ('ELECTRONICS', 'ELEC', 'PHONES', 'COMPUTERS') THEN 'ELECTRONICS'
         WHEN upper(trim(product_category)) IN ('APPAREL', 'CLOTHING', 'CLOTHES', 'FASHION') THEN 'APPAREL'
         WHEN upper(trim(product_category)) IN ('FURNITURE', 'HOME') THEN 'FURNITURE'
         WHEN upper(trim(product_category)) IN ('FOOD & BEVERAGE', 'FOOD', 'BEVERAGE', 'GROCERIES') THEN 'FOOD & BEVERAGE'
         WHEN upper(trim(product_category)) IN ('SPORTS', 'OUTDOOR', 'OUTDOORS') THEN 'SPORTS & OUTDOORS'
         ELSE 'OTHER'
       END AS category_standardized
FROM (SELECT DISTINCT product_category FROM product_master)
