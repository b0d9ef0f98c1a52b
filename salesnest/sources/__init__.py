"""Reading and writing: declared schemas, table stores, document collections and text dumps."""
