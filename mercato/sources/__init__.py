"""Reading inputs and writing results: feeds, CSV files, documents and snapshots."""
