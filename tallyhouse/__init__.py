"""Tallyhouse: a retail sales warehouse on Spark, from CSV exports to KPI views."""

from tallyhouse.schema import Calendar, Star
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Calendar", "Star", "Warehouse", "build_session"]
