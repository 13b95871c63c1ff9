"""Jobs: compositions of operators over stored tables, with I/O at the edges."""
