"""Writers for tables and JSON exports. They never overwrite or delete existing data."""
