"""A PySpark sales warehouse that loads CRM and ERP extracts into a validated star schema."""

from starmill.plans.refresh import refresh_warehouse
from starmill.session import build_session
from starmill.sources.csv_files import read_csv
from starmill.sources.layers import LoadRefused
from starmill.sources.warehouse import Warehouse

__all__ = ["LoadRefused", "Warehouse", "build_session", "read_csv", "refresh_warehouse"]
