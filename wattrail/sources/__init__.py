"""Sources and sinks: Parquet tables, landing-zone log files, written outputs."""
