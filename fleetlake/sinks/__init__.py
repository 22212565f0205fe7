"""Writers: raw landing, table replacement, snapshots, the insert-only merge and publishing."""
