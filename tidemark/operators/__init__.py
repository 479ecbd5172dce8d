"""DataFrame-to-DataFrame steps of the two feeds."""
