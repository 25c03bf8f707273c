"""Export the marts and the datasets for the dashboard pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from snapmart.plans import reports
from snapmart.plans.marts import LANGUAGE_TRENDS, TRENDING_REPOS
from snapmart.sources.tables import Release
from snapmart.sources.warehouse import Warehouse

DASHBOARD = "dashboard"


def refresh(
    warehouse: Warehouse,
    marts: Mapping[str, DataFrame],
    topic: str = reports.DEFAULT_TOPIC,
) -> Release:
    """Export both `marts` in full and derive the eight page datasets from that export.

    All ten datasets replace the previous export atomically, so a page never mixes two builds.
    """
    with warehouse.released(DASHBOARD).next_release() as release:
        release.write(marts)
        repos_df = release.read(TRENDING_REPOS)
        languages_df = release.read(LANGUAGE_TRENDS)
        release.write(reports.build_page_datasets(repos_df, languages_df, topic))
    return release
