"""DataFrame-to-DataFrame building blocks of the factor workflow."""
