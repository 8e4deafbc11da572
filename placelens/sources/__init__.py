"""Sources and sinks: table scans, partitioned writes, text import/export."""
