"""Match normalized task names against the rule table. Within a rule kind, the lowest matching id takes priority."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import nested_literal
from caseflow.operators.fragments import (
    build_gram_index,
    build_hashed_index,
    match_fragments_by_join,
    with_hashed_index,
)
from caseflow.operators.joins import balanced_join
from caseflow.operators.sizing import (
    fits_broadcast,
    materialize_for_join,
    row_bytes,
    coalesce_if_small,
)
from caseflow.settings import TASK_NAME
from caseflow.sources.workspace import materialize

# Precomputed fragment match: a one-element array holding the (nullable) work group, or null if not yet computed.
KNOWN_MATCH = "_known_fragment_match"


class _RuleSizes(NamedTuple):
    n_bytes: int
    n_fragments: int
    fragment_bytes: int


def _highest_priority_group(condition: Column | bool = True) -> Column:
    """Return an aggregate that selects the work group of the lowest-id rule satisfying ``condition``."""
    return F.min_by("work_group", F.when(F.lit(condition), F.col("rule_id")))


@dataclass(frozen=True)
class RuleSet:
    """A rule table of any size, joined to tasks by broadcast when its measured size allows."""

    table: DataFrame

    def prepared(self) -> Self:
        """Eagerly compute the size statistics and lookup plans, and return ``self``."""
        _ = self._sizes, self._by_name, self._hashed_index
        return self

    def of_kind(self, *kinds: str) -> DataFrame:
        """Return the rules of the given kinds."""
        return self._rules.where(F.col("rule_kind").isin(*kinds))

    def with_exact_matches(self, tasks: DataFrame) -> DataFrame:
        """Join on task name to add the ``_override`` and ``_fallback`` groups and the ``_by_process`` map."""
        return balanced_join(
            tasks, self._by_name, [TASK_NAME], facts_bytes=self._sizes.n_bytes
        )

    def with_known_match(self, names: DataFrame) -> DataFrame:
        """Add ``KNOWN_MATCH`` to the memoized frequent names, so tasks with those names skip the fragment search."""
        if self._hashed_index is None:
            return names
        indexed, group = self.with_fragment_match(names)
        return indexed.select(*names.columns, F.array(group).alias(KNOWN_MATCH))

    def with_fragment_match(
        self, tasks: DataFrame, names_from: DataFrame | None = None
    ) -> tuple[DataFrame, Column]:
        """Return the tasks and an expression for the group of the highest-priority 'contains' rule matching each name.

        Batch and streaming queries both probe the same index in place. An index too large to broadcast (on the order
        of 100,000 rules) is joined to the distinct names instead; streams must then be classified in ``foreachBatch``.
        If ``tasks`` is expensive to compute, pass a cheaper DataFrame with the same names as ``names_from``.
        """
        if self._hashed_index is not None:
            indexed, best_match = with_hashed_index(
                tasks, TASK_NAME, self._hashed_index, self._sizes.n_fragments
            )
            group = best_match["work_group"]
            if KNOWN_MATCH in tasks.columns:
                group = F.when(F.isnull(KNOWN_MATCH), group).otherwise(
                    F.col(KNOWN_MATCH)[0]
                )
            return indexed, group
        if tasks.isStreaming:
            raise ValueError(
                f"{self._sizes.n_fragments} fragment rules are too many to match outside foreachBatch"
            )
        names = tasks if names_from is None else names_from
        matches = match_fragments_by_join(
            names, TASK_NAME, materialize(self._fragment_index)
        )
        groups = materialize_for_join(
            matches.select(TASK_NAME, F.col("outcome.work_group").alias("_contained"))
        )
        return balanced_join(tasks, groups, [TASK_NAME], keys_from=names), F.col(
            "_contained"
        )

    def nearest(self, names: DataFrame, max_edits: int) -> DataFrame:
        """Find each name's closest exact-name rule within ``max_edits``: ``rule_id``, ``work_group`` and ``n_edits``.

        Rule keys are split into ``max_edits + 1`` segments. At least one segment is unchanged in any match, so the
        segments serve as join keys.
        """
        rules = self.of_kind("override", "fallback")
        max_key_length = rules.agg(F.max(F.length("task_key"))).first()[0] or 0
        bounds = [
            F.floor(F.length("task_key") * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        segments = (
            F.substring("task_key", start + 1, end - start)
            for start, end in zip(bounds, bounds[1:], strict=False)
        )
        rules = rules.withColumn("piece", F.explode(F.array(*segments)))
        candidates = _explode_substrings(
            names.where(F.length(TASK_NAME) <= max_key_length + max_edits),
            rules,
            "piece",
        )
        return (
            candidates.join(rules, "piece")
            .withColumn("n_edits", F.levenshtein(TASK_NAME, "task_key", max_edits))
            .where("n_edits >= 0")
            .groupBy(TASK_NAME)
            .agg(F.min(F.struct("n_edits", "rule_id", "work_group")).alias("best"))
            .select(TASK_NAME, "best.rule_id", "best.work_group", "best.n_edits")
        )

    @cached_property
    def _rules(self) -> DataFrame:
        return coalesce_if_small(self.table)

    @cached_property
    def _by_name(self) -> DataFrame:
        kind = F.col("rule_kind")
        process = F.when(kind == "process", F.col("process_key")).alias("process")
        by_kind = self._rules.groupBy(F.col("task_key").alias(TASK_NAME), kind, process)
        top_rules = by_kind.agg(_highest_priority_group().alias("group"))
        process_entry = F.when(F.isnotnull("process"), F.struct("process", "group"))
        return top_rules.groupBy(TASK_NAME).agg(
            *(
                F.max(F.when(kind == name, F.col("group"))).alias(f"_{name}")
                for name in ("override", "fallback")
            ),
            F.map_from_entries(F.collect_list(process_entry)).alias("_by_process"),
        )

    @cached_property
    def _fragment_index(self) -> DataFrame:
        rules = self.of_kind("contains")
        return build_gram_index(
            rules.selectExpr(
                "task_key AS fragment", "struct(rule_id, work_group) AS outcome"
            )
        )

    @cached_property
    def _hashed_index(self) -> Column | None:
        can_broadcast = fits_broadcast(self._fragment_index, self._sizes.fragment_bytes)
        return (
            build_hashed_index(self._fragment_index, self._sizes.n_fragments)
            if can_broadcast
            else None
        )

    @cached_property
    def _sizes(self) -> _RuleSizes:
        fragment_bytes = F.when(F.col("rule_kind") == "contains", row_bytes(self.table))
        (sizes,) = self._rules.agg(
            F.sum(row_bytes(self.table)), F.count(fragment_bytes), F.sum(fragment_bytes)
        ).collect()
        return _RuleSizes(*(size or 0 for size in sizes))


def _explode_substrings(names: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Explode each name into all substrings with the same length as any key, stored in ``key_col``."""
    lengths = nested_literal(
        keys.agg(F.collect_set(F.length(key_col))).first()[0], "array<int>"
    )
    with_size = names.select(TASK_NAME, F.explode(lengths).alias("size")).where(
        F.col("size") <= F.length(TASK_NAME)
    )
    with_start = with_size.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.length(TASK_NAME) - F.col("size") + 1)),
    )
    return with_start.select(
        TASK_NAME, F.substring(TASK_NAME, F.col("start"), F.col("size")).alias(key_col)
    )
