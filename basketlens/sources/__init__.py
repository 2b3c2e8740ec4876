"""I/O for input tables, CSV files, saved model weights, versioned outputs and scratch storage."""
