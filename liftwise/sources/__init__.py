"""Data I/O: explicit schemas, CSV, raw export lines and versioned output folders."""
