"""The batch flow: landing zone -> bronze -> raw serving -> silver -> serving totals.

Each stage writes its table into a new attempt folder and, once the write
has committed, records a journal entry (stage, folders, rows) in the flow's
root.  Readers only ever see journaled folders, so a stage stopped inside a
write leaves nothing visible, and a restarted flow skips finished stages and
repeats unfinished ones from scratch.  Silver in append mode is the list of
folders of every run, so an append that is repeated is never doubled.

Row counts are taken with ``observe`` while each stage writes, not by
reading the table again.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerloom.operators.serving import upsert_totals_clustered, upsert_transactions
from ledgerloom.operators.silver import stamp_run
from ledgerloom.operators.totals import daily_totals
from ledgerloom.schemas import TOTALS_COLUMNS
from ledgerloom.sources.landing import parse_landing_lines, read_landing_folder

log = logging.getLogger("ledgerloom")

STAGES = ["bronze", "raw_serving", "silver", "totals_serving"]

_JOURNAL_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("folders", ArrayType(StringType())),
        StructField("rows", LongType()),
        StructField("counts", StringType()),
    ]
)


def _obs(name: str) -> Observation:
    return Observation(f"{name}-{uuid.uuid4().hex[:8]}")


class StageFailed(RuntimeError):
    """A stage of the flow failed; the flow stops and nothing after it runs."""


class StopRequested(RuntimeError):
    """The flow was asked to stop after a stage (used to exercise restarts)."""


@dataclass
class StageRecord:
    stage: str
    folders: list[str]
    rows: int
    counts: dict = field(default_factory=dict)


class BatchFlow:
    """Runs the four stages of the batch flow under ``root``, resuming from its journal.

    Inputs: ``landing_lines`` (a DataFrame of landing lines) or ``landing_folder``
    (a path of landing CSV files), ``served_txns`` and ``served_totals``.  With
    ``silver_mode="append"`` silver is ``base_silver`` (folders of earlier runs)
    plus this run's totals; by default it is this run's totals alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        fmt: str = "parquet",
        silver_mode: str = "overwrite",
        base_silver: list[str] | None = None,
    ):
        if silver_mode not in ("overwrite", "append"):
            raise ValueError("silver_mode must be 'overwrite' or 'append'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.silver_mode = silver_mode
        self.base_silver = list(base_silver or [])
        self._done: dict[str, StageRecord] = {}

    # Journal.
    def _journal_dir(self) -> str:
        return f"{self.root}/journal"

    def finished(self) -> dict[str, StageRecord]:
        """Stages recorded as finished, read from the journal."""
        try:
            df = self.spark.read.schema(_JOURNAL_SCHEMA).json(f"{self._journal_dir()}/*")
            rows = df.collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return {}
            raise
        out = {}
        for r in rows:
            out[r["stage"]] = StageRecord(r["stage"], list(r["folders"]), int(r["rows"]), json.loads(r["counts"] or "{}"))
        return out

    def _record(self, rec: StageRecord) -> None:
        row = [(rec.stage, rec.folders, rec.rows, json.dumps(rec.counts))]
        entry = self.spark.createDataFrame(row, _JOURNAL_SCHEMA).coalesce(1)
        entry.write.mode("overwrite").json(f"{self._journal_dir()}/{rec.stage}")
        self._done[rec.stage] = rec
        log.info("stage %s finished: %d rows (%s)", rec.stage, rec.rows, rec.counts)

    def table(self, stage: str) -> DataFrame:
        """The committed table of a finished stage."""
        if stage not in self._done:
            self._done = self.finished()
        rec = self._done.get(stage)
        if rec is None:
            raise KeyError(f"stage {stage} has not finished")
        return self.spark.read.format(self.fmt).load(rec.folders)

    def _attempt(self, stage: str) -> str:
        return f"{self.root}/{stage}/attempt-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, stage: str, extra: dict[str, Observation] | None = None) -> tuple[str, int, dict]:
        folder = self._attempt(stage)
        obs = Observation(f"{stage}-rows-{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).mode("overwrite").save(folder)
        counts = {k: {n: int(v) for n, v in o.get.items()} for k, o in (extra or {}).items()}
        return folder, int(obs.get["rows"]), counts

    # Stages.
    def _bronze(self, inputs: dict) -> StageRecord:
        if "landing_folder" in inputs:
            raw = read_landing_folder(self.spark, inputs["landing_folder"])
        else:
            raw = parse_landing_lines(inputs["landing_lines"])
        folder, rows, _ = self._write(raw, "bronze")
        return StageRecord("bronze", [folder], rows, {"rows_written": rows})

    def _raw_serving(self, inputs: dict[str, DataFrame]) -> StageRecord:
        bronze = self.table("bronze")
        sent, dropped = _obs("raw-sent"), _obs("raw-null-ids")
        bronze = bronze.observe(dropped, F.count_if(F.col("transaction_id").isNull()).alias("null_ids"))
        incoming = bronze.where(F.col("transaction_id").isNotNull()).observe(sent, F.count(F.lit(1)).alias("rows"))
        table = upsert_transactions(inputs["served_txns"], incoming)
        folder, stored, counts = self._write(table, "raw_serving", {"sent": sent, "dropped": dropped})
        return StageRecord(
            "raw_serving", [folder], counts["sent"]["rows"],
            {"rows_sent": counts["sent"]["rows"], "null_ids_dropped": counts["dropped"]["null_ids"], "keys_stored": stored},
        )

    def _silver(self, inputs: dict[str, DataFrame]) -> StageRecord:
        totals = stamp_run(daily_totals(self.table("bronze")))
        folder, rows, _ = self._write(totals, "silver")
        folders = [folder]
        if self.silver_mode == "append":
            folders = self.base_silver + folders
        return StageRecord("silver", folders, rows, {"totals_written": rows})

    def _totals_serving(self, inputs: dict[str, DataFrame]) -> StageRecord:
        silver = self.table("silver")
        sent, dropped = _obs("totals-sent"), _obs("totals-null-days")
        silver = silver.observe(dropped, F.count_if(F.col("transaction_date").isNull()).alias("null_days"))
        incoming = silver.where(F.col("transaction_date").isNotNull()).observe(sent, F.count(F.lit(1)).alias("rows"))
        table = upsert_totals_clustered(inputs["served_totals"], incoming)
        folder, stored, counts = self._write(table, "totals_serving", {"sent": sent, "dropped": dropped})
        return StageRecord(
            "totals_serving", [folder], counts["sent"]["rows"],
            {"rows_sent": counts["sent"]["rows"], "null_days_dropped": counts["dropped"]["null_days"], "keys_stored": stored},
        )

    def run(self, inputs: dict[str, DataFrame], *, stop_after: str | None = None) -> dict[str, StageRecord]:
        """Run every unfinished stage in order; raise StageFailed on the first failure."""
        steps = {
            "bronze": self._bronze,
            "raw_serving": self._raw_serving,
            "silver": self._silver,
            "totals_serving": self._totals_serving,
        }
        done = self.finished()
        self._done = dict(done)
        for stage in STAGES:
            if stage not in done:
                try:
                    rec = steps[stage](inputs)
                except Exception as err:
                    raise StageFailed(f"stage {stage} failed: {err}") from err
                self._record(rec)
                done[stage] = rec
            else:
                log.info("stage %s already finished, skipped", stage)
            if stop_after == stage:
                raise StopRequested(f"stopped after {stage}")
        return done

    def serving_totals(self) -> DataFrame:
        return self.table("totals_serving").select(*TOTALS_COLUMNS)

    def stage_counts(self) -> DataFrame:
        """Rows each stage handled: bronze rows, raw rows sent, totals written, totals sent."""
        done = self._done or self.finished()
        rows = [
            ("bronze", done["bronze"].rows),
            ("raw_served", done["raw_serving"].rows),
            ("silver", done["silver"].rows),
            ("totals_served", done["totals_serving"].rows),
        ]
        return self.spark.createDataFrame(rows, "stage string, n_rows long")
