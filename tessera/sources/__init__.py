"""Readers and writers: parquet tables, versioned snapshot tables, XML order files,
.xlsx workbooks, delimited text and JDBC."""
