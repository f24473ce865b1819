"""Generic DataFrame operators that take column names as arguments and contain no basketball-specific logic."""
