"""Export ingestion: reading Parquet tables and XLSX workbooks, and casting cell values."""
