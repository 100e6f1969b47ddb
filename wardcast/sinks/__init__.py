"""Writers for reports, the date-partitioned history table and tables updated by key."""
