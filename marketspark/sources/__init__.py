"""Sources and sinks: vendor tables, the partitioned lake, exports and file scans."""
