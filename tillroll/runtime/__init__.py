"""Running on a cluster: the session, size limits, checkpoints and concurrent actions."""
