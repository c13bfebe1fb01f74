"""Log, table and stream analytics on PySpark."""

from tallyworks.session import build_session

__all__ = ["build_session"]
