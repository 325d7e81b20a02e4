"""End-to-end match jobs. Jobs that write tables use a new scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollforward.plans.matches import styles
from rollforward.sources.raw import read_raw
from rollforward.sources.warehouse import Warehouse
