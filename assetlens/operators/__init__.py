"""DataFrame-to-DataFrame operators of the asset, change, traffic and pattern work."""
