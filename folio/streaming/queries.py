"""Streaming queries over the landed tables.

A stream reads a folder in which files arrive. Each query first writes its
landed table to such a folder in landing-time order, then lets the stream take
it in a few micro-batches, and returns the table that the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from folio import schemas
from folio.plans.layers import Layers
from folio.session import new_run_dir
from folio.sources.tables import read_table

BATCHES = 3

