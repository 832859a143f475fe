"""Predefined queries on shop data, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables defined by ``sources.shop.ShopTables``. Monetary values are computed as exact
decimals and returned as doubles. A query that runs a job writes to a new folder under ``spark.checkpoint.dir``;
call the job in ``tillroll.plans`` or ``tillroll.streaming`` directly to choose the output folder.

``sql/`` contains equivalent DuckDB queries wherever the logic is expressible in SQL, and the tests compare the two.
"""
