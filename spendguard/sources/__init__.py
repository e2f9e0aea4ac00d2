"""Sources and sinks: the service's Parquet tables, CSV uploads and exports, relational
databases over JDBC, and snapshot directories for changed tables."""
