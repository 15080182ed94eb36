"""Listening-history analytics on Apache Spark.

``functions``  column expressions for dates, text and metrics
``sources``    I/O for tables, the store, raw JSON, text logs and CSV lookups
``operators``  DataFrame-to-DataFrame transformations containing all business logic
``learning``   models trained on the play history and its metadata
``jobs``       batch entry points that update a store or write to an output directory
``streaming``  streaming entry points that update tables as files arrive
``plans``      predefined queries with the signature ``query(spark, data_dir)``
``llm``        optional text corpus preprocessing for language model training
"""

__version__ = "0.1.0"
