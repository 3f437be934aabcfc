"""Jobs: one function per report, ``job(spark, tables_dir, **parameters)``.

``tables_dir`` holds the site's tables as ``<name>.parquet``.  Jobs that must
write (quarantine tables, archives, message folders) write under
``output_dir`` when given, else under a fresh folder inside the session's
checkpoint folder, and return what they wrote, read back as a DataFrame.
"""
