"""Predefined queries over a directory of the shop's tables; each takes ``(spark, data_dir)``.

The directory is never modified. Queries that load, publish or stream work on copies in a scratch
workspace, replaying recorded lines and requests as incoming files. Each module has a companion ``*_sql``
module that defines its expected results in DuckDB SQL, wherever SQL can express them.
"""
