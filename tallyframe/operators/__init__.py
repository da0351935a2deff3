"""DataFrame-to-DataFrame building blocks: cleaning, encoders, aggregations, joins, exact ranks,
splits, metrics and boosted-tree models."""
