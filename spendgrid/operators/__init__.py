"""DataFrame operators over the curated billing table and the catalog tables."""
