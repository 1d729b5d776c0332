"""Sources and sinks: Parquet tables, CSV folders and exports, Excel workbooks."""
