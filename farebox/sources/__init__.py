"""Inputs and outputs: Parquet tables and table streams, delivered text files
(batch and streaming, in arrival order), and the one-file CSV report sink."""
