"""The production job that loads the feeds into the dimension, restartable at every stage."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from storeatlas.functions.sql import as_utc, literal
from storeatlas.history import versioning
from storeatlas.plans.chain import StoreChain
from storeatlas.plans.maintenance import read_latest_communes, read_latest_dimension
from storeatlas.plans.release_gate import SUITES, GateResult, run_checks
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.session import materialize_as_parquet
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import CLOSED_VERSIONS, CURRENT_VERSIONS, Warehouse
from storeatlas.stores import duplicates, lineage, merging

log = logging.getLogger(__name__)

STAGES = ("validated", "deduplicated", "enriched", "dimension")
BUILT, REUSED = "built", "reused"


def select_stages(
    stage: str, upstream: bool = False, downstream: bool = False
) -> tuple[str, ...]:
    """Return `stage`, optionally with its upstream stages, downstream stages, or both."""
    index = STAGES.index(stage)
    return STAGES[0 if upstream else index : len(STAGES) if downstream else index + 1]


class DailyRun:
    """One pipeline run at `run_time`. Each stage writes the table of the same name.

    Each stage's commit is tagged with a fingerprint of its inputs: run time, rules, input files and
    upstream tables. A rerun reuses the tables whose fingerprint still matches.

    With `full_refresh`, the dimension is rebuilt from today's stores and loses its history.
    With `keep_lineage`, this run and all later ones record lineage for the versions they create.
    With `replay`, the feeds are reconstructed as of `run_time` from the delivered records.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        run_time: datetime,
        rules: Rules = DEFAULT_RULES,
        full_refresh: bool = False,
        keep_lineage: bool = False,
        replay: bool = False,
    ):
        inputs = Inputs(spark, input_dir, run_time if replay else None)
        self.warehouse = Warehouse(spark, output_dir)
        communes = read_latest_communes(inputs, self.warehouse)
        self.chain = StoreChain(inputs, as_utc(run_time), rules, communes)
        self.full_refresh = full_refresh
        self.keep_lineage = keep_lineage or self.warehouse["version_origins"].exists()
        self._merges: dict[int, merging.MergeResult] = {}

    def build(
        self, stages: Sequence[str] = STAGES, force: bool = False
    ) -> dict[str, str]:
        """Bring `stages` up to date and return whether each was built or reused."""
        actions = {}
        for stage in stages:
            fingerprint = self._stamp(stage)
            is_up_to_date = (
                not force and self.warehouse[stage].commit().tag == fingerprint
            )
            if not is_up_to_date:
                self._build(stage, fingerprint)
            actions[stage] = REUSED if is_up_to_date else BUILT
            log.info("%s: %s", stage, actions[stage])
        return actions

    def check(
        self, suites: Sequence[str] = SUITES, fail_fast: bool = False
    ) -> GateResult:
        """Run the data quality checks on the output tables and record the results."""
        return run_checks(
            self.table, self.warehouse, suites, fail_fast, self.chain.rules
        )

    def table(self, name: str) -> DataFrame:
        """Read a stage's output table, or the raw 'feeds'."""
        if name == "dimension":
            return read_latest_dimension(self.chain.inputs, self.warehouse)
        return self.chain.feeds if name == "feeds" else self.warehouse[name].read()

    def report(self, actions: Mapping[str, str]) -> DataFrame:
        """Summarize the result of `build`, with the row count of each stage's table."""
        stage_reports = (
            self.table(stage).selectExpr(
                f"{literal(stage)} AS stage",
                f"{literal(action)} AS action",
                "count(*) AS row_count",
            )
            for stage, action in actions.items()
        )
        return reduce(DataFrame.union, stage_reports)

    def _stamp(self, stage: str) -> str:
        chain = self.chain
        files = map(chain.inputs.location, (*chain.inputs.feed_tables(), "communes"))
        hash_inputs = [
            chain.run_time.isoformat(),
            chain.rules,
            *(file.fingerprint() for file in files),
        ]
        upstream_tables = ["communes", *STAGES[: STAGES.index(stage)][-1:]]
        hash_inputs += [
            self.warehouse[table].commit().number for table in upstream_tables
        ]
        if stage == "dimension":
            hash_inputs.append(self.full_refresh)
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def _build(self, stage: str, fingerprint: str) -> None:
        target = self.warehouse[stage]
        match stage:
            case "validated":
                target.replace(self.chain.validate(), fingerprint)
            case "deduplicated":
                target.replace(self._merge().stores(), fingerprint)
            case "enriched":
                target.replace(
                    self.chain.enrich(self.table("deduplicated")), fingerprint
                )
            case "dimension":
                self._build_dimension(fingerprint)

    def _merge(self) -> merging.MergeResult:
        """Return the merge result for the stored `validated` table, cached per commit."""
        commit_number = self.warehouse["validated"].commit().number
        rules = self.chain.rules
        if commit_number not in self._merges:
            validated = self.table("validated")
            links = duplicates.build_profile_links(validated, rules)
            self._merges = {commit_number: merging.MergeResult(validated, links, rules)}
        return self._merges[commit_number]

    def _build_dimension(self, fingerprint: str) -> None:
        """Merge changes into the stored dimension, bootstrapping from the input table if needed.

        Newly closed versions are appended, and only the current ones are rewritten.
        """
        chain = self.chain
        target = self.warehouse["dimension"]
        stores = self.table("enriched")
        has_history = target.exists() or chain.inputs.location("dim_magasin").exists()
        if self.full_refresh or not has_history:
            versions = versioning.build_new_versions(stores, chain.run_time)
            self._record_origins(versions)
            target.replace(versions, fingerprint)
            return
        existing = read_latest_dimension(chain.inputs, self.warehouse)
        changes = materialize_as_parquet(
            versioning.build_change_set(stores, existing, chain.run_time, chain.rules)
        )
        self._record_origins(versioning.get_current_versions(changes))
        affected_partitions = [CURRENT_VERSIONS]
        if target.exists():
            # A closed version can share a key with a new one only if it started at this run time.
            may_collide = f"NOT is_current AND valid_from = {literal(chain.run_time)}"
            if not existing.filter(may_collide).isEmpty():
                affected_partitions.append(CLOSED_VERSIONS)
            existing = target.read(affected_partitions)
        target.rewrite(
            affected_partitions, versioning.merge(existing, changes), fingerprint
        )

    def _record_origins(self, new_versions: DataFrame) -> None:
        """Upsert lineage before its versions are written, so a restart loses or duplicates none."""
        if self.keep_lineage:
            traced = lineage.trace(self._merge().members(), self.chain.stores)
            self.warehouse["version_origins"].upsert(
                lineage.version_origins(new_versions, traced)
            )
