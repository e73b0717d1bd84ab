"""Jobs that write and read stored tables: exports, the layered batch job and query runners."""
