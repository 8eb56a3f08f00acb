"""Composed plans: the clean model, analyses, pipeline stages and warehouse jobs."""
