"""Resumable end-to-end pipeline from raw file ingestion to model monitoring."""

import datetime
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from ratemill.jobs.foundation import consolidate
from ratemill.jobs.ingest import ingest_files
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.tables import DEFAULT_TABLES, RunTables
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.sources.files import SharedPath
from ratemill.sources.model_store import read_model
from ratemill.sources.warehouse import Warehouse, WriteMode
from ratemill.workspace import unique_name

log = logging.getLogger(__name__)


def run_chain(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    model_path: str,
    run_date: datetime.date,
    work_folder: str,
    *,
    today: datetime.date | None = None,
    tables: RunTables = DEFAULT_TABLES,
    stop_after: str | None = None,
) -> list[str]:
    """Ingest, consolidate, score and monitor one run date; return the steps that were executed.

    `folders` maps each source table to its input folder. Completed steps write a success marker to
    `work_folder` and are skipped on rerun. This matters most for ingestion, which would generate
    new IDs that no longer join to the stored predictions. A failed step aborts the run, since each
    step depends on the previous ones. History rows are stamped with `today`.

    The source and foundation tables are shared across run dates. A run stops reading them once its
    snapshots are written; if another date overwrites them before then, the run reloads them.
    """
    spark = warehouse.spark
    run = DatedRun(warehouse, run_date, today, tables)
    model = read_model(spark, model_path)
    work_path = SharedPath(spark, work_folder)

    def ingest(table: str) -> None:
        report = ingest_files(RawLoanFiles(spark, folders[table]), warehouse, table)
        warehouse.overwrite(report, f"{table}_files")

    def write_snapshots() -> None:
        loans = warehouse.read(tables.foundation)
        run.snapshot_inputs(loans)
        run.snapshot_actuals(loans)

    def needs_history_row(
        history_table: str, read_run_rows: Callable[[], DataFrame]
    ) -> bool:
        """Guard against a duplicate row if a run failed between an append and its marker write."""
        return not warehouse.exists(history_table) or read_run_rows().isEmpty()

    def record_summary() -> None:
        if needs_history_row(tables.summary_history, run.summaries):
            run.append_summary(run.read(tables.inputs))

    def record_model_error() -> None:
        if needs_history_row(tables.performance_history, run.errors):
            run.append_error()

    load_steps = {f"ingest_{table}": partial(ingest, table) for table in folders}
    load_steps["consolidate"] = partial(
        consolidate, warehouse, list(folders), tables.foundation, WriteMode.OVERWRITE
    )
    steps = load_steps | {
        "snapshot": write_snapshots,
        "summarize": record_summary,
        "featurize": partial(run.store_features, f"{work_folder}/feature_export"),
        "score": partial(run.store_predictions, model),
        "measure": record_model_error,
    }
    if stop_after and stop_after not in steps:
        raise ValueError(f"stop_after must be one of {', '.join(steps)}")

    markers = {name: work_path / f"finished/{run_date}/{name}" for name in steps}
    if markers["snapshot"].exists():
        markers |= dict.fromkeys(load_steps, markers["snapshot"])
    else:
        claim_id = _get_claim_id(work_path / "loaded_for", run_date)
        markers |= {
            name: work_path / f"finished/{run_date}/{claim_id}/{name}"
            for name in load_steps
        }

    executed_steps = []
    for name, step in steps.items():
        if not markers[name].exists():
            log.info("running %s for %s", name, run_date)
            step()
            markers[name].write_text("")
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps


def _get_claim_id(claim_file: SharedPath, run_date: datetime.date) -> str:
    """Return this date's claim ID for the shared tables, creating one unless it used them last."""
    if not (claim_file.exists() and claim_file.read_text().startswith(f"{run_date}_")):
        claim_file.write_text(unique_name(str(run_date)))
    return claim_file.read_text()
