"""Predefined queries with the signature ``query(spark, data_dir, ...)``, returning a DataFrame.

``data_dir`` is a directory of ``NAME.parquet`` tables or a store, and is never modified. A query
that wraps a job runs it against a temporary store or a new output directory inside the session's
shared directory, and returns the result.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
