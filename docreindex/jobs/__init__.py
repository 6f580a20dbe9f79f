"""Ready-made jobs over stored tables.

Every job takes ``(spark, table_dir)``, reads the Parquet tables it needs from
``table_dir`` and returns a DataFrame.  Parameters such as the standard reindex
selection are module constants that callers can override by calling the
underlying operators directly.
"""
