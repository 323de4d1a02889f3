"""Credit-limit and exposure analytics for a bank's month-end statements, on Apache Spark."""

from headroom.plans.book import CreditBook
from headroom.plans.reporting.from_text import (
    exposure_report_from_text,
    limit_summary_from_text,
)
from headroom.plans.reporting.limits import limit_summary
from headroom.plans.reporting.report import exposure_report, save_exposure_report
from headroom.rules import Rules
from headroom.session import build_session
from headroom.sources.layouts import MissingColumnsError
from headroom.sources.published import read_table
from headroom.sources.stored import delimited_text
from headroom.sources.tables import Shared
from headroom.sources.text_files import (
    QuotingError,
    SurplusFieldsWarning,
    read_statement,
)

__all__ = [
    "CreditBook",
    "MissingColumnsError",
    "QuotingError",
    "Rules",
    "Shared",
    "SurplusFieldsWarning",
    "build_session",
    "delimited_text",
    "exposure_report",
    "exposure_report_from_text",
    "limit_summary",
    "limit_summary_from_text",
    "read_statement",
    "read_table",
    "save_exposure_report",
]
