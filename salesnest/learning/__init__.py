"""Models trained on sales history: prices, late shipments, segments and recommendations."""
