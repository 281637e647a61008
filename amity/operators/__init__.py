"""operators of the amity package."""
