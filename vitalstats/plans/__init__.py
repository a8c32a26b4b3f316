"""Jobs: preparation, aggregation, the archive path, and ready-to-run queries over a folder."""
