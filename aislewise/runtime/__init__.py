"""What every job needs from the cluster: a session, its file systems and shared scratch space."""
