SELECT * FROM order_docs
