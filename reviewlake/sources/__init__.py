"""Sources and sinks: input tables, CSV files and uploads, and the table store."""
