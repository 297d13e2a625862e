"""Queries over the trip tables and files: the two reports and their typed and
drill-down variants, per-trip columns, ingest and validation, per-record
event-time reports, file-to-file jobs and per-file stream progress. Each
`run_*(spark, data_dir)` binds a plan to the tables of one folder."""
