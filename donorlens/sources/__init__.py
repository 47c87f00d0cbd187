"""Sources and sinks: zip archives of CSV exports, delimited text, catalog
tables and JDBC databases."""
