"""sources of the amity package."""
