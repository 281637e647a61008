"""streaming of the amity package."""
