"""Transaction analytics for retail banking, written as Spark DataFrame jobs."""

from tallymill.functions.classes import Cutoffs
from tallymill.plans.analysis import analyze
from tallymill.plans.batch import report_paths, run_batch
from tallymill.plans.conversion import convert_exports
from tallymill.plans.enrichment import enrich
from tallymill.plans.merge import merge_tables
from tallymill.sources.export import export_results
from tallymill.sources.tables import BankTables, load_bank

__version__ = "0.1.0"

__all__ = [
    "BankTables",
    "Cutoffs",
    "analyze",
    "convert_exports",
    "enrich",
    "export_results",
    "load_bank",
    "merge_tables",
    "report_paths",
    "run_batch",
]
