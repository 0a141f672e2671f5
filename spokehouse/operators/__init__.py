"""DataFrame transformations for cleaning, merging, validation, aggregation and reporting."""
