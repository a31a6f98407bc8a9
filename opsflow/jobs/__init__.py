"""Entry points ``job(spark, root) -> DataFrame`` over a folder of tables, with SQL statements of their results."""
