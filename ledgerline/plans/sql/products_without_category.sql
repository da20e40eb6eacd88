-- uses: clean_categories, clean_products
SELECT prod_id, cat_id, prod_name FROM clean_products WHERE category_name IS NULL
