"""I/O for source files, archives, stored tables and the SQL catalog."""
