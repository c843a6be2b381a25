"""Sources: typed scans of CSV lines, ride logs, trip marks and tagged JSON."""
