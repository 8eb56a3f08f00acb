"""Relational operators of the cleansing pipeline, the quality checks and the warehouse layer."""
