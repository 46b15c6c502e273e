"""Data-quality profiles of raw sources and integrity checks of conformed tables."""
