"""Generic DataFrame operators, independent of the domain's column names."""
