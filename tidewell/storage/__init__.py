"""Storage for snapshots, monthly files, layered tables and the warehouse."""
