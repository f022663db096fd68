"""Trip readers and writers for landing CSV files, the partitioned store and the catalog."""
