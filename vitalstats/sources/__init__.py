"""Input tables, staged CSV files, ZIP archives, index pages, and output sinks."""
