"""End-to-end pipeline: import leads, sync sends, refresh the cube, reconcile and publish."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from sendscope.plans.publish import publish_from_cube
from sendscope.plans.store import Store
from sendscope.session import map_concurrently, run_concurrently
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources.schemas import DELIVERIES, FEED, LEADS, SENDS
from sendscope.sources.versions import DatasetBundle, VersionMetadata, VersionedOutput
from sendscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def sync_to_report(
    source: Warehouse,
    start: date,
    end: date,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    tag_internal: bool = False,
) -> DatasetBundle:
    """Update the store in `output` and publish the report for the date range to `output/report`.

    Only data affected by the feed and deliveries is rewritten. Each stage saves a digest of its
    inputs with its output. Reruns skip stages whose inputs are unchanged, so an interrupted run
    resumes where it stopped. `output` may be the source directory itself.

    Raises `ReconciliationError` if reconciliation fails; the updated tables are not rolled back.
    """
    spark = source.spark
    internal_recipients = source.internal_recipients if tag_internal else None
    store = Store(spark, output, settings, internal_recipients).start_from(
        source, SENDS, LEADS
    )
    feed_fingerprint, deliveries_fingerprint = map_concurrently(
        spark, source.fingerprint, [FEED, DELIVERIES]
    )
    import_leads = partial(store.import_leads, source.deliveries)
    sync = partial(store.sync, source.feed)
    run_concurrently(
        spark,
        lambda: _run_stage(store.leads, import_leads, deliveries_fingerprint),
        lambda: _run_stage(store.sends, sync, feed_fingerprint),
    )
    cube = store.refresh_cube(source.senders)
    report = DatasetBundle(spark, f"{output}/report")

    def publish(metadata: VersionMetadata) -> None:
        publish_from_cube(
            cube.read(), store.sends.read(), start, end, report.root, notes=metadata
        )

    _run_stage(report, publish, cube.current().number, start, end)
    return report


def _run_stage(
    target: VersionedOutput,
    stage_fn: Callable[[VersionMetadata], object],
    *inputs: object,
) -> None:
    """Call `stage_fn` unless `target` was already built from the same `inputs`."""
    digest = hashlib.sha256(repr(inputs).encode()).hexdigest()
    if target.notes().get("inputs") == digest:
        log.info("%s is up to date", target.root)
    else:
        log.info("Writing %s", target.root)
        stage_fn({"inputs": digest})
