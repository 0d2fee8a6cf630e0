"""Ready-made jobs over the service's tables.

A job is a function of a session and the data folder that returns a DataFrame. Its other arguments
have defaults. Jobs that store something do so under `output`, or in scratch space if that is left out.
The `*_sql` modules state the same results as brute-force DuckDB SQL, for the tests to compare with.
"""
