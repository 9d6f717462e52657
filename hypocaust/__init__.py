"""PySpark scoring, model training and reporting for a fleet of home heating controllers."""

from hypocaust.session import build_session
from hypocaust.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
