"""plans of the amity package."""
