"""DataFrame transformations and aggregations that return DataFrames or bounded-size statistics. None writes output."""
