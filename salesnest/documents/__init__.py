"""Query, reshape, join, repair, load and export stored order documents."""
