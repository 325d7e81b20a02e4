"""Queries that replay a stored raw table through each streaming job and return the job's final output.

``deliveries`` is the number of micro-batches the table is split into.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollforward.functions.times import utc_date
from rollforward.plans.traffic.messages import PROCESSED_EVENTS, decode, hits
from rollforward.plans.traffic.sessions import SESSION_EVENTS
from rollforward.sources import raw
from rollforward.sources.raw import read_raw
from rollforward.sources.scratch import materialize, make_scratch_path
from rollforward.sources.tables import LAST_BATCH, Table
from rollforward.sources.topics import FolderTopic
from rollforward.sources.warehouse import Warehouse
from rollforward.streaming import activity, leaderboards, sessions
