"""DataFrame-to-DataFrame operators of the market model."""
