"""Web archives (WARC, ISO 28500): write pages, make whole-file gzip splittable, and read records by index."""
