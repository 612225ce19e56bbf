"""DataFrame-to-DataFrame jobs over the access log tables."""
