"""Loading raw batches into the marketplace tables.

A load validates a raw batch against the registry's rules, drops repeats and key
conflicts, and appends what remains, with the semantics of `INSERT ... ON CONFLICT DO
NOTHING`: rows already in the target win, then the row with the smallest id.

The whole batch is labelled in one plan: every distinct row gets an outcome (accepted,
rejected or skipped) and a reason, so a single write can store the accepted rows and the
quarantine together. Repeats of an id collapse by a shuffle on the id, conflicts are
resolved by a grouped minimum per key joined back (one very common key is reduced by
partial aggregation instead of landing in one task), and references are checked by joins
against the parent's distinct ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.relational import keys_not_null
from pulseboard.operators.tables import conform, flag_first, flag_present
from pulseboard.sources.schema import Table, table

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
OUTCOME = "outcome"
REASON = "reason"


@dataclass
class LoadResult:
    """A labelled batch: the distinct rows with `outcome` and `reason` columns."""

    labelled: DataFrame
    columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        """Rows to append, every column unchanged."""
        return self.labelled.where(F.col(OUTCOME) == ACCEPTED).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """Quarantined rows with their `reason`."""
        return self.labelled.where(F.col(OUTCOME) == REJECTED).select(*self.columns, REASON)

    @property
    def skipped(self) -> DataFrame:
        """Rows dropped because their id or key is already loaded or taken by a smaller id."""
        return self.labelled.where(F.col(OUTCOME) == SKIPPED).select(*self.columns, REASON)


def _reason(spec: Table, refs_ok: Mapping[str, Column]) -> Column:
    """The first broken rule of a row, or null when the row is valid."""
    checks: list[tuple[Column, str]] = []
    for c in spec.not_null:
        checks.append((F.col(c).isNull(), f"null {c}"))
    for c, n in spec.max_length.items():
        checks.append((F.char_length(F.col(c)) > F.lit(n), f"{c} longer than {n}"))
    for ref in spec.references:
        if ref.column in refs_ok:
            checks.append((F.col(ref.column).isNotNull() & ~refs_ok[ref.column],
                           f"unknown {ref.column}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def validate_batch(raw: DataFrame, name: str, target: DataFrame | None = None,
                   parents: Mapping[str, DataFrame] | None = None) -> LoadResult:
    """Label a raw batch of table `name`: accepted, rejected or skipped, with a reason.

    `target` is the current table (None for a first load); `parents` maps a parent table
    name to the frame whose ids a reference must match. References to parents not given
    are not checked. Repeats of an id collapse to one labelled row. The batch is first
conformed to the declared schema (see `pulseboard.operators.tables.conform`).
    """
    spec = table(name)
    cols = spec.columns
    parents = parents or {}
    # Omitted columns take their declared defaults, as an insert would give them.
    rows = conform(raw, name).dropDuplicates(["id"])

    # Validation: not-null, text limits and references.
    refs_ok: dict[str, Column] = {}
    for ref in spec.references:
        if ref.parent in parents:
            flag = f"_ok_{ref.column}"
            ids = parents[ref.parent].select(F.col("id").alias(ref.column))
            rows = flag_present(rows, ids, [ref.column], flag)
            refs_ok[ref.column] = F.col(flag)
    rows = rows.withColumn("_invalid", _reason(spec, refs_ok))

    in_target = F.lit(False)
    if target is not None:
        rows = flag_present(rows, target, ["id"], "_loaded")
        in_target = F.col("_loaded")
    valid = ~in_target & F.col("_invalid").isNull()

    # Key conflicts: the target's keys win, then the smallest id per key.
    key_taken = F.lit(False)
    key_lost = F.lit(False)
    if spec.conflict_key:
        key = list(spec.conflict_key)
        if target is not None:
            rows = flag_present(rows, target, key, "_key_taken")
            key_taken = F.col("_key_taken")
        rows = flag_first(rows, valid & ~key_taken, key, "_key_first")
        key_lost = keys_not_null(key) & ~F.col("_key_first")
    kept = valid & ~key_taken & ~key_lost

    # A second unique column (registry_code): later repeats are rejected.
    code_bad = F.lit(False)
    if ("registry_code",) in spec.unique_keys and spec.conflict_key != ("registry_code",):
        code = ["registry_code"]
        code_taken = F.lit(False)
        if target is not None:
            rows = flag_present(rows, target, code, "_code_taken")
            code_taken = F.col("_code_taken")
        rows = flag_first(rows, kept & ~code_taken, code, "_code_first")
        code_bad = F.col("registry_code").isNotNull() & (code_taken | ~F.col("_code_first"))

    outcome = (F.when(in_target, F.lit(SKIPPED))
                .when(F.col("_invalid").isNotNull(), F.lit(REJECTED))
                .when(~kept, F.lit(SKIPPED))
                .when(code_bad, F.lit(REJECTED))
                .otherwise(F.lit(ACCEPTED)))
    reason = (F.when(in_target, F.lit("id already loaded"))
               .when(F.col("_invalid").isNotNull(), F.col("_invalid"))
               .when(key_taken, F.lit("key already loaded"))
               .when(~kept, F.lit("key conflict"))
               .when(code_bad, F.lit("duplicate registry_code")))
    labelled = rows.select(*cols, outcome.alias(OUTCOME), reason.alias(REASON))
    return LoadResult(labelled=labelled, columns=cols)
