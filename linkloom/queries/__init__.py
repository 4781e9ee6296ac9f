"""Built-in queries over a crawl directory, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent.
"""
