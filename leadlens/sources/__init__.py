"""Readers and writers: Parquet, CSV, text, Excel workbooks and batch-merged stores."""
