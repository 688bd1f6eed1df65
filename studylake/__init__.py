"""Bronze, Silver and Gold tables of clinical-study registry records, built with PySpark."""

from studylake.lake import Lake
from studylake.session import configure, create_session

__all__ = ["Lake", "configure", "create_session"]
__version__ = "0.1.0"
