"""I/O for table folders, the transactional table store, CSV files and landing folders."""
