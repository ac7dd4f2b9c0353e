"""DataFrame-to-DataFrame operators of the archive's analyses."""
