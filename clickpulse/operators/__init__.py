"""DataFrame-to-DataFrame transforms of the click-stream store."""
