"""End-to-end jobs.  Each ``*_table``-style function takes (spark, data_dir, ...)
and returns a DataFrame; ``write_*`` functions also save the result."""
