"""PySpark ETL jobs and reports for text, retail, cloud billing, transit and taxi data."""

from tallyhouse.session import build_session

__all__ = ["build_session"]
