"""DataFrame-to-DataFrame operators over booking tables."""
