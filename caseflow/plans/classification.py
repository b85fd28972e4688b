"""Jobs that clean labels and assign tasks to work groups."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions import labels, text
from caseflow.operators import cards, work_groups
from caseflow.operators.memo import with_memoized
from caseflow.operators.quality import require_same_count
from caseflow.operators.staging import stage_tasks
from caseflow.plans.extracts import get_oldest_and_newest_extracts
from caseflow.plans.inputs import Inputs
from caseflow.settings import ROW, WORK_GROUP
from caseflow.sources.workspace import materialize


def text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task name's trimmed, cleaned, folded and canonical keys, used to match spelling variants."""
    normalizers = {
        "trimmed": text.trimmed_text,
        "clean": text.clean_text,
        "folded": text.fold_text,
        "canonical": text.canonical_key,
    }
    tasks = Inputs(spark, data_dir).table("permit_tasks")
    return with_memoized(
        tasks, {name: (func, "tarea") for name, func in normalizers.items()}
    ).select(ROW, *normalizers)


def normalize_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each task's unit to its official work group. Unknown units pass through."""
    tasks = Inputs(spark, data_dir).table("permit_tasks")
    return with_memoized(
        tasks, {"work_group": (work_groups.normalize_group, "estadosgc")}
    ).select(ROW, "work_group")


def classify_work_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task a work group using the name, signer, unit and process rules, and report which one applied."""
    return Inputs(spark, data_dir).classified_tasks.select(
        ROW, WORK_GROUP, "decided_by"
    )


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign work groups to the anonymised newest extract from the oldest one's map, classifying unmatched tasks."""
    inputs = Inputs(spark, data_dir)
    oldest, newest = get_oldest_and_newest_extracts(inputs)
    stale_map = work_groups.group_map(
        work_groups.classify_raw_tasks(oldest, inputs.rules, inputs.signers)
    )
    assigned = work_groups.assign_groups(stage_tasks(newest), inputs.rules, stale_map)
    result = materialize(assigned.select(ROW, WORK_GROUP, "from_map"))
    require_same_count(newest, result, "attaching work groups")
    return result


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count group map entries per work group, including unclassified entries."""
    return work_groups.group_coverage(Inputs(spark, data_dir).classified_tasks)


def suggest_group_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unclassified task name with the closest existing rule, to help maintain the rules."""
    inputs = Inputs(spark, data_dir)
    return work_groups.suggest_rules(inputs.classified_tasks, inputs.rules)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each task's attributes as Spanish title-case labels."""
    return with_memoized(
        Inputs(spark, data_dir).staged_tasks, cards.DISPLAY_LABELS
    ).select(ROW, *cards.DISPLAY_LABELS)


def municipality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each task's coded or misspelled place to its canonical municipality label."""
    inputs = Inputs(spark, data_dir)
    labelled = cards.with_municipality_label(
        inputs.table("permit_tasks"), inputs.places, ROW
    )
    return labelled.select(ROW, labelled["municipio"].alias("municipio_label"))


def group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's cleaned year-and-permit label and its family, which is the label without the year."""
    tasks = Inputs(spark, data_dir).table("permit_tasks")
    labelled = with_memoized(
        tasks, {"grupo_label": (labels.label_group, "grupo")}
    ).select(ROW, "grupo_label")
    return labelled.withColumn("familia", labels.group_family("grupo_label"))
