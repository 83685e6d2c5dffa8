"""Table readers, line parsers and delimited text readers and writers."""
