"""File formats, scratch storage and atomic commits for output tables."""
