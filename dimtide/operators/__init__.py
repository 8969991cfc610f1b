"""DataFrame transformations for dimensions, change feeds and histories. They write no tables."""
