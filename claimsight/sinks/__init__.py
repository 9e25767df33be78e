"""Writers: delimited files, zipped delimited files, warehouse tables."""
