SELECT * FROM products WHERE product_line IN ('Classic Cars', 'Vintage Cars')
