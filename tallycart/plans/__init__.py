"""Reports, implemented as DataFrame transformations.

A report's ``run_*`` function runs it on a directory of source tables. The ``sql`` directory holds
reference implementations in plain DuckDB SQL, which the tests compare the reports against.
"""
