"""Assign tasks to work groups using prioritised rules."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import (
    ColumnOrName,
    eval_once,
    built_once,
    block_filter_pushdown,
    lookup_value,
)
from caseflow.functions.labels import NO_GROUP
from caseflow.functions.text import canonical_key, fold_text, has_text, normalize_text
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.joins import balanced_join, co_located_join
from caseflow.operators.memo import get_source_columns, with_memoized
from caseflow.operators.ordering import with_row_number
from caseflow.operators.rules import KNOWN_MATCH, RuleSet
from caseflow.operators.sizing import has_hot_key, measure_size_bytes, coalesce_if_small
from caseflow.operators.staging import stage_tasks
from caseflow.settings import (
    CASE,
    EMPLOYEE,
    POSITION,
    ROW,
    TASK_KEY,
    TASK_NAME,
    WORK_GROUP,
)
from caseflow.sources.workspace import materialize

# The six official work groups.
CITIZEN_SERVICE = "Atención al ciudadano"
USER_SERVICE = "Atención al usuario"
LEGAL = "Gestión Jurídica - Ambiental"
CONTROL = "Gestión Control - Ambiental"
RECORDS = "Gestión documental"
APPLICANT = "Usuario"
OFFICIAL_GROUPS = (CITIZEN_SERVICE, USER_SERVICE, LEGAL, CONTROL, RECORDS, APPLICANT)

# Maps canonical unit names to official groups.
UNIT_ALIASES = {
    "atencion al ciudadano": CITIZEN_SERVICE,
    "gestion atencion al ciudadano": CITIZEN_SERVICE,
    "atencion al usuario": USER_SERVICE,
    "gestion documental": RECORDS,
    "usuario": APPLICANT,
    "gestion usuario": APPLICANT,
}

# Normalized name of the task whose group depends on the signer.
SIGNING_TASK = "firmas"

UNCLASSIFIED_STEP = "none"

# The first steps of the rule cascade in priority order, each mapped to the lookup column that holds its group.
_LOOKUP_COLUMNS = {
    "override": "_override",
    "signer": "_signer_group",
    "unit": "_unit",
    "fallback": "_fallback",
}


class SignerLookup(NamedTuple):
    """Work groups by normalized signer, with the measured size. Always joined, to keep names out of query plans."""

    groups: DataFrame
    n_bytes: int


def build_signer_lookup(signers: DataFrame) -> SignerLookup:
    """Build a lookup from a signer table of any size. For signers in several lists, the lowest ``list_rank`` wins."""
    groups = (
        coalesce_if_small(signers)
        .groupBy(fold_text("signer_name").alias("_signer"))
        .agg(
            F.min(F.struct("list_rank", "work_group"))["work_group"].alias(
                "_signer_group"
            )
        )
        .where(F.col("_signer") != "")
    )
    return SignerLookup(groups, measure_size_bytes(signers))


@built_once
def normalize_group(unit: ColumnOrName) -> Column:
    """Map a unit name to its official group. Unknown units are returned normalized; blanks become null."""

    def match_official_group(key: Column) -> Column:
        return (
            F.when(key.contains("ambiental") & key.contains("gestion control"), CONTROL)
            .when(key.contains("ambiental") & key.contains("gestion juridica"), LEGAL)
            .otherwise(lookup_value(UNIT_ALIASES, key))
        )

    return F.coalesce(
        lookup_value({group: group for group in OFFICIAL_GROUPS}, unit),
        eval_once(canonical_key(unit), match_official_group),
        eval_once(normalize_text(unit), lambda text: F.when(text != "", text)),
    )


_RULE_INPUTS = {
    TASK_NAME: (fold_text, "tarea_nombre"),
    "_unit": (normalize_group, "estado_sgc"),
}

# Staged columns whose frequent values are memoized during classification.
CLASSIFICATION_TEXT_COLUMNS = get_source_columns(_RULE_INPUTS)


def with_task_key(tasks: DataFrame) -> DataFrame:
    """Add the normalized task name, the last component of the task key, if it is missing."""
    return (
        tasks
        if TASK_NAME in tasks.columns
        else tasks.withColumn(TASK_NAME, fold_text("tarea_nombre"))
    )


def _with_rule_inputs(
    tasks: DataFrame, rules: RuleSet, common: HeavyHitters | None
) -> DataFrame:
    """Add the normalized task name, fragment matches for frequent names and the unit's official group, if missing."""
    if "_unit" in tasks.columns:
        return tasks
    return with_memoized(
        tasks.drop(TASK_NAME),
        _RULE_INPUTS,
        common,
        {"tarea_nombre": rules.with_known_match},
    )


def classify_work_group(
    tasks: DataFrame,
    rules: RuleSet,
    signers: SignerLookup | None = None,
    common: HeavyHitters | None = None,
) -> DataFrame:
    """Add each staged task's work group and ``decided_by``, the first step of the rule cascade that matched.

    If ``signers`` is given, the tasks must include the employee column, which is dropped from the output. Otherwise
    the signer step is skipped. ``common`` holds the heavy hitters of the ``CLASSIFICATION_TEXT_COLUMNS``, if known.
    """
    keyed = _with_rule_inputs(tasks, rules, common)
    excluded_columns = EMPLOYEE, WORK_GROUP, "decided_by", "_unit", KNOWN_MATCH
    passthrough_columns = (
        f"`{name}`" for name in keyed.columns if name not in excluded_columns
    )
    matched, fragment_group = rules.with_fragment_match(
        _with_lookups(keyed, rules, signers), names_from=keyed
    )
    outcome = F.coalesce(
        *_lookup_matches(),
        eval_once(fragment_group, partial(_match_result, "contains")),
        *_default_matches(),
    )
    classified = matched.withColumn("_outcome", outcome)
    return classified.selectExpr(
        *passthrough_columns,
        f"_outcome[0] AS {WORK_GROUP}",
        "_outcome[1] AS decided_by",
    )


def classify_raw_tasks(
    raw: DataFrame, rules: RuleSet, signers: SignerLookup
) -> DataFrame:
    """Stage and classify raw tasks that include the employee name. The output has no PII columns."""
    return classify_work_group(stage_tasks(raw, keep=[EMPLOYEE]), rules, signers)


def _with_lookups(
    keyed: DataFrame, rules: RuleSet, signers: SignerLookup | None
) -> DataFrame:
    """Add the ``_LOOKUP_COLUMNS``. The signer is normalized first so that Spark can fuse the two joins."""
    if signers is None:
        return rules.with_exact_matches(keyed).withColumn(
            "_signer_group", F.lit(None).cast("string")
        )
    with_signer = keyed.withColumn("_signer", _normalized_signer())
    matched = rules.with_exact_matches(with_signer)
    return balanced_join(
        matched,
        signers.groups,
        ["_signer"],
        facts_bytes=signers.n_bytes,
        keys_from=with_signer,
    )


def _match_result(step: str, group: Column) -> Column:
    return F.when(group.isNotNull(), F.array(group, F.lit(step)))


@built_once
def _lookup_matches() -> list[Column]:
    return [_match_result(step, F.col(name)) for step, name in _LOOKUP_COLUMNS.items()]


@built_once
def _default_matches() -> list[Column]:
    def match_process(process: Column) -> Column:
        return _match_result("process", F.try_element_at("_by_process", process))

    process_match = F.when(
        F.size("_by_process") > 0,
        eval_once(canonical_key("proceso_tarea"), match_process),
    )
    return [process_match, _match_result(UNCLASSIFIED_STEP, F.lit(NO_GROUP))]


@built_once
def _normalized_signer() -> Column:
    return F.when(
        F.col(TASK_NAME) == SIGNING_TASK, eval_once(F.col(EMPLOYEE), fold_text)
    )


def build_group_map_entries(classified: DataFrame) -> DataFrame:
    """Return each task key's row count, plus the work group and row number of its first row in input order."""
    return classified.groupBy(*TASK_KEY).agg(
        F.min_by(WORK_GROUP, ROW).alias(WORK_GROUP),
        F.min(ROW).alias("first_fila"),
        F.count("*").alias("n_rows"),
    )


def group_map(classified: DataFrame) -> DataFrame:
    """Build the lookup from task key to work group, preserving signer-based assignments without signer names."""
    return build_group_map_entries(classified).select(*TASK_KEY, WORK_GROUP)


def with_mapped_group(classified: DataFrame) -> DataFrame:
    """Replace each task's work group with the one that :func:`group_map` would assign to its key.

    A window needs only one shuffle and classifies each task once, but it sends all rows for a key to one partition.
    If any (case, position) pair is a hot key, the map is built and joined instead.
    """
    if has_hot_key(classified, [CASE, POSITION]):
        return balanced_join(
            classified.drop(WORK_GROUP), group_map(classified), TASK_KEY
        )
    return classified.withColumn(WORK_GROUP, first_group_per_key())


def first_group_per_key() -> Column:
    """Return a window expression for the work group of each task key's first row in input order."""
    key_window = (
        Window.partitionBy(*TASK_KEY)
        .orderBy(ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.first(WORK_GROUP).over(key_window)


def assign_groups(
    tasks: DataFrame,
    rules: RuleSet,
    lookup: DataFrame | None = None,
    common: HeavyHitters | None = None,
    co_located: bool = False,
) -> DataFrame:
    """Add work groups to anonymised tasks from a possibly stale group map, flagging matches with ``from_map``.

    Tasks with a missing or blank entry fall back to the rules, skipping the signer step as it needs employee names.
    Set ``co_located`` only if the tasks and map are identically bucketed by case and no task has a null case id.
    """
    if lookup is None:
        mapped = tasks.withColumn("_mapped", F.lit(None).cast("string"))
    else:
        valid_entries = lookup.where(has_text(WORK_GROUP)).select(
            *TASK_KEY, F.col(WORK_GROUP).alias("_mapped")
        )
        join_fn = co_located_join if co_located else balanced_join
        mapped = join_fn(
            _with_rule_inputs(tasks, rules, common), valid_entries, TASK_KEY
        )
    return classify_work_group(mapped, rules, common=common).select(
        *tasks.columns,
        F.coalesce("_mapped", WORK_GROUP).alias(WORK_GROUP),
        F.isnotnull("_mapped").alias("from_map"),
    )


def rank_groups(totals: DataFrame, size_col: str, name_col: str) -> DataFrame:
    """Add ``rank_no`` by ``size_col`` descending, then ``name_col``. Unknown units make the group count unbounded."""
    ranked = with_row_number(
        coalesce_if_small(totals).withColumn("_negated", -F.col(size_col)),
        ["_negated", name_col],
        "rank_no",
    )
    return ranked.select(
        name_col,
        F.col("rank_no").cast("int"),
        *(column for column in totals.columns if column != name_col),
    )


def group_coverage(classified: DataFrame) -> DataFrame:
    """Rank groups by map entry count and add totals of raw, deduplicated, classified and unclassified rows."""
    group_counts = materialize(
        build_group_map_entries(classified)
        .groupBy(WORK_GROUP)
        .agg(F.count("*").alias("n_entries"), F.sum("n_rows").alias("n_rows"))
    )
    n_unclassified = F.sum(
        F.when(F.col(WORK_GROUP) == NO_GROUP, F.col("n_entries")).otherwise(0)
    )
    totals = group_counts.agg(
        F.sum("n_rows").alias("total_raw"),
        F.sum("n_entries").alias("total_entries"),
        (F.sum("n_entries") - n_unclassified).alias("total_classified"),
        n_unclassified.alias("total_unclassified"),
    ).first()
    return rank_groups(
        group_counts.drop("n_rows"), "n_entries", WORK_GROUP
    ).withColumns(
        {name: F.lit(total).cast("bigint") for name, total in totals.asDict().items()}
    )


def suggest_rules(
    classified: DataFrame, rules: RuleSet, max_edits: int = 3
) -> DataFrame:
    """Return each unclassified task name with the closest exact-name rule within ``max_edits``, if any."""
    unclassified_names = materialize(
        classified.withColumn(
            TASK_NAME,
            block_filter_pushdown(
                F.when(F.col("decided_by") == UNCLASSIFIED_STEP, F.col(TASK_NAME))
            ),
        )
        .where(F.col(TASK_NAME) != "")
        .groupBy(TASK_NAME)
        .agg(F.count("*").alias("n_tasks"), F.countDistinct(CASE).alias("n_cases"))
    )
    return unclassified_names.join(
        rules.nearest(unclassified_names, max_edits), TASK_NAME, "left"
    )
