"""Vendor scorecards and purchasing analytics on Spark."""

from dockscore.plans.scoring import Scoring
from dockscore.session import build_session
from dockscore.settings import Settings
from dockscore.sources.schemas import SourceTable
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import ErpTables

__all__ = [
    "ErpTables",
    "Scoring",
    "Settings",
    "SourceTable",
    "StoredTable",
    "build_session",
]
