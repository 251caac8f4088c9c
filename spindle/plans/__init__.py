"""End-to-end jobs. Each module holds DataFrame-level functions (tables
in, table out), ``run_*`` functions that read the raw tables from a folder
and write the job's outputs, and SQL that states the same result for
cross-checking with another engine."""
