SELECT * FROM closed_product_versions
