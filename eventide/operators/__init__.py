"""DataFrame operators: ordered blocks, scans, sequences, windows, watermarks."""
