"""Sources and sinks: table readers, request plans, fetcher, archive, staging, publishing."""
