"""Domain-independent DataFrame operators: joins, nesting, ordering and hierarchies."""
