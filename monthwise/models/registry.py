"""Registry of trainable forecaster families, and model persistence."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from monthwise.settings import Timeline
from monthwise.sources.storage import read_document, write_document

FAMILIES = {}
