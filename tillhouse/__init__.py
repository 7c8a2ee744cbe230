"""A retail sales warehouse on Spark: loads, reports, customer segments and forecasts."""

from tillhouse.warehouse.star import Warehouse

__all__ = ["Warehouse"]
