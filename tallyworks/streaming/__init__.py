"""Structured Streaming jobs.

No job uses a watermark, so late-arriving records are always counted and results do not depend on
micro-batch boundaries. `queries.py` runs the jobs over a directory of stored tables, and the `.sql` files
define their expected final results in plain DuckDB SQL.
"""
