"""functions of the amity package."""
