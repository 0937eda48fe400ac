"""Readers and writers: the Parquet tables of a data folder, text, CSV and
pipe-delimited files, the raw decimal-comma exports, and run-folder sinks."""
