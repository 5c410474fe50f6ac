"""Full-refresh table replication from a source to a target, driven by a manifest or a control table."""
