"""DataFrame-to-DataFrame steps of the refinement and digest applications."""
