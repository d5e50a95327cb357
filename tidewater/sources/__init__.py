"""Sources and sinks: typed table reads, export files, message decoding, table layouts."""
