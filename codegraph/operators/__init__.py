"""DataFrame-to-DataFrame operators of the code graph."""
