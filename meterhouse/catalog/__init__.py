"""Reports on data lake metadata: snapshots, file logs, object listings and load registries."""
