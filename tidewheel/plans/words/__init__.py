"""Word counts, indexes and vocabulary growth over lines of text."""
