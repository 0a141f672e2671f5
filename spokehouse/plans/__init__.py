"""Jobs that chain operators with reads and writes: set up, load, refresh and export."""
