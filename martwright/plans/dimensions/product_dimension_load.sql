SELECT product_code, product_name, category, brand FROM product_master
