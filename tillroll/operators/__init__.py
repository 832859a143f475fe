"""DataFrame-to-DataFrame transformations. They do not print or write output tables."""
