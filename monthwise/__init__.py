"""Prepare, forecast and evaluate large panels of monthly series on Apache Spark."""

from monthwise.session import build_session
from monthwise.settings import PanelSpec, Timeline

__all__ = ["PanelSpec", "Timeline", "build_session"]
