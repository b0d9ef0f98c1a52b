"""Ten sales reports over flat tables and documents, plus variants that correct double counting."""
