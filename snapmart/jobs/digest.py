"""Compact settled history partitions into digests so that builds avoid a full scan.

The marts need only the latest row per key, and the quality checks only the invalid rows. A digest
stores just these rows up to a cutoff date, and a build unions it with the remaining partitions.
It also records a fingerprint of each partition's files. If a load overwrites any of them, the stale
digest is ignored until it is rebuilt, so it can make a build cheaper but never change its result.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from snapmart.operators.keyed import latest_per_key
from snapmart.plans.quality import REQUIRED_COLUMNS, has_any_null
from snapmart.runtime import run_concurrently
from snapmart.sources.warehouse import KEYS, Warehouse

log = logging.getLogger(__name__)

DIGESTS = "digests"
# Partitions at least this old are considered settled, meaning unlikely to be reloaded.
SETTLED_AFTER_DAYS = 3


def update(warehouse: Warehouse, until: date) -> None:
    """Incrementally update the digests of both history tables through `until`.

    Dates already covered by a digest are retained, and an up-to-date digest is not rewritten.
    """
    run_concurrently(
        warehouse.spark,
        *[partial(_update_digest, warehouse, name, until) for name in KEYS],
    )


def read_history_with_digests(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return both history tables by name, substituting digests for the partitions they cover."""
    return {name: _read_table_with_digest(warehouse, name) for name in KEYS}


def _read_table_with_digest(warehouse: Warehouse, name: str) -> DataFrame:
    if not warehouse.released(f"{DIGESTS}/{name}").exists():
        return warehouse.raw(name).read()
    return _read_dates(warehouse, name, warehouse.raw(name).fingerprints())


def _read_dates(
    warehouse: Warehouse, name: str, fingerprints: Mapping[str, int]
) -> DataFrame:
    """Read the date partitions in `fingerprints`, using the digest where possible."""
    raw = warehouse.raw(name)
    digests = warehouse.released(f"{DIGESTS}/{name}")
    if digests.exists():
        digest = digests.current()
        covered = digest.notes["dates"]
        if covered.items() <= fingerprints.items():
            return digest.read("rows").unionByName(
                raw.read(fingerprints.keys() - covered.keys())
            )
        log.warning(
            "the digest of %s no longer fits its dates, so they are read in full", name
        )
    return raw.read(fingerprints)


def _update_digest(warehouse: Warehouse, name: str, until: date) -> None:
    digests = warehouse.released(f"{DIGESTS}/{name}")
    covered = digests.current().notes["dates"] if digests.exists() else {}
    cutoff = max([until.isoformat(), *covered])
    settled = {
        day: fp
        for day, fp in warehouse.raw(name).fingerprints().items()
        if day <= cutoff
    }
    if settled == covered:
        return
    df = _read_dates(warehouse, name, settled)
    is_invalid = has_any_null(REQUIRED_COLUMNS[name])
    latest_df = latest_per_key(df.filter(~is_invalid), KEYS[name])
    with digests.next_release() as digest:
        digest.write({"rows": latest_df.unionByName(df.filter(is_invalid))})
        digest.notes["dates"] = settled
