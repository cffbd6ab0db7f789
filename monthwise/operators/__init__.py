"""DataFrame-to-DataFrame transformations. None of them writes job output."""
