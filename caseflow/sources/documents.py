"""Export and read the two JSON documents used by the static map, stored as JSON Lines partitioned by section.

::

    document=tramites/section=header   {"ts":...,"src":[...],"nota_geo":...}
    document=tramites/section=kpis     {"n":...,"gps":...}
    document=tramites/section=grupos   {"i":0,"g":"Usuario",...}        one line per work group
    document=tramites/section=t        [2000003,0,1,...]                one line per case
    document=tareas/section=x          {"id":2000003,"from":1,"x":[[1,0,"2018-01-04 12:44",...],...]}
    document=.../section=m             [0,"Tolmira"]                    one line per dictionary entry
    document=.../section=layout        {"fields":[...],"shards":4}      array field order and shard count

Each section is further partitioned by ``shard``. A case's tasks are in shard ``id % shards``, so a client fetches only
that shard; other sections use shard 0. Long histories span multiple lines, each storing its first step in ``from``.
``manifest.json`` is used to locate each shard's files; see :mod:`caseflow.sources.published`.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.columns import block_filter_pushdown
from caseflow.functions.numbers import DISPLAY_NUMBER_TYPE, integer_divide
from caseflow.operators.dashboard import CARD_DICTIONARY_SPECS, Dashboard
from caseflow.operators.dictionaries import Dictionaries, decode
from caseflow.operators.joins import union_all
from caseflow.operators.sizing import materialize_for_join
from caseflow.settings import CASE, POSITION, STEP
from caseflow.sources.published import TextSize, get_data_folder, write_lines
from caseflow.sources.tables import empty_table, one_row
from caseflow.sources.workspace import materialize

log = logging.getLogger(__name__)

CASES, TASKS = "tramites", "tareas"
WARN_BYTES = 20 * 1024 * 1024

# Fields of the case and task arrays, in order. No other fields are exported from the gold layer.
CASE_FIELDS = {
    CASE: "bigint",
    "m": "int",
    "g": "int",
    "a": "int",
    "c": "int",
    "e": "int",
    "n_tareas": "bigint",
    "n_tareas_sgc": "bigint",
    "horas": DISPLAY_NUMBER_TYPE,
    "dias": DISPLAY_NUMBER_TYPE,
    "lat": "double",
    "lon": "double",
    "o": "int",
}
TASK_FIELDS = {
    POSITION: "bigint",
    "n": "int",
    "inicio": "string",
    "fin": "string",
    "horas": DISPLAY_NUMBER_TYPE,
    "dias": DISPLAY_NUMBER_TYPE,
    "g": "int",
    "a": "int",
    "p": "int",
    "contada": "int",
    "et": "int",
}

# Maps each document's dictionary names to their label columns.
LABELS = {
    CASES: {spec.dictionary: column for column, spec in CARD_DICTIONARY_SPECS.items()},
    TASKS: {
        "n": "nombre",
        "g": "grupo",
        "a": "agrupacion",
        "p": "proceso",
        "et": "estado_tarea",
    },
}
SECTIONS = {
    CASES: ("kpis", "grupos", "t", *LABELS[CASES]),
    TASKS: ("x", *LABELS[TASKS]),
}

STEPS_PER_LINE = 1_000
STEPS_PER_SHARD = 20_000
HISTORY_LINE_SCHEMA = "id bigint, from bigint, x array<array<string>>"
LINES_SCHEMA = "value string, document string, section string, shard int"


def export_dashboard(dashboard: Dashboard, path: str, sources: Sequence[str]) -> None:
    """Overwrite the export at ``path`` with both documents in a single write."""
    write_sections(build_dashboard_sections(dashboard, sources), path)


def build_dashboard_sections(
    dashboard: Dashboard, sources: Sequence[str]
) -> list[DataFrame]:
    """Build all sections of the case and task documents."""
    groups_df = as_section(dashboard.coded_groups, CASES, "grupos", _json_object("*"))
    summary_df = _summary(dashboard.headline_kpis, sources)
    case_sections = build_case_sections(dashboard.case_cards, dashboard.dictionaries)
    return [summary_df, groups_df, *case_sections, *build_task_sections(dashboard)]


def build_case_sections(
    case_cards: DataFrame, dictionaries: Dictionaries
) -> list[DataFrame]:
    """Build the layout, case and dictionary sections of the case document."""
    encoded_df = dictionaries.encode(case_cards, CARD_DICTIONARY_SPECS, [CASE])
    return [
        _layout_section(encoded_df.sparkSession, CASES, CASE_FIELDS, shards=1),
        as_section(encoded_df, CASES, "t", _json_array(CASE_FIELDS)),
        _dictionary_sections(dictionaries, CASES),
    ]


def build_task_sections(dashboard: Dashboard) -> list[DataFrame]:
    """Build the layout, history and dictionary sections of the task document."""
    shards = shard_count(dashboard.n_steps)
    # Build lines in the existing case partitions before shuffling by shard. A very long history spans many files.
    lines_df = dashboard.coded_steps.transform(_history_lines).rows.withColumn(
        "shard", F.pmod(CASE, shards)
    )
    lines_df = lines_df.repartition(
        "shard", integer_divide(F.col("first_step") - 1, STEPS_PER_SHARD)
    )
    record = F.format_string(
        '{"id":%s,"from":%s,"x":[%s]}', CASE, "first_step", "tasks"
    )
    return [
        _layout_section(lines_df.sparkSession, TASKS, TASK_FIELDS, shards),
        as_section(lines_df, TASKS, "x", record, shard=F.col("shard")),
        _dictionary_sections(dashboard.dictionaries, TASKS),
    ]


def shard_count(n_steps: int) -> int:
    """Return the shard count for ``n_steps``: 1 or a prime, to avoid skew when case IDs have a regular stride."""
    candidates = count(max(ceil(n_steps / STEPS_PER_SHARD), 1))
    return next(
        n for n in candidates if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )


def write_sections(
    sections: Sequence[DataFrame], path: str, notes: Mapping[str, object] | None = None
) -> TextSize:
    """Overwrite ``path`` with the given sections and record ``notes`` in the manifest."""
    return write_lines(
        union_all(sections), path, "document", "section", "shard", notes=notes
    )


@dataclass(frozen=True)
class Export:
    """Reader for the JSON lines of an export."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Export":
        """Read a completed export from ``path``."""
        return cls(spark.read.schema(LINES_SCHEMA).text(get_data_folder(spark, path)))

    @classmethod
    def empty(cls, spark: SparkSession) -> "Export":
        """Create an export with no lines."""
        return cls(empty_table(spark, LINES_SCHEMA))

    def section(self, document: str, *names: str) -> DataFrame:
        """Return the lines of the named sections, with the JSON text in the ``value`` column."""
        return self.lines.where(
            (F.col("document") == document) & F.col("section").isin(*names)
        )

    def coded_cases(self) -> DataFrame:
        """Parse the exported cases, leaving labels dictionary-encoded."""
        parsed_df = self.section(CASES, "t").select(
            F.from_json("value", "array<string>").alias("values")
        )
        return parsed_df.select(*_cast_fields(CASE_FIELDS))

    def coded_tasks(self) -> DataFrame:
        """Parse the exported histories into one row per task, leaving labels dictionary-encoded."""
        record = F.from_json("value", HISTORY_LINE_SCHEMA)
        return (
            self.section(TASKS, "x")
            .select(F.inline(F.array(record)))
            .select("id", "from", F.posexplode("x").alias("offset", "values"))
            .select(
                F.col("id").alias(CASE),
                (F.col("from") + F.col("offset")).alias(STEP),
                *_cast_fields(TASK_FIELDS),
            )
        )

    def history_lengths(self) -> DataFrame:
        """Count the exported tasks per case as ``n_history``."""
        by_case = self.section(TASKS, "x").groupBy(parse_case_id().alias(CASE))
        return by_case.agg(F.sum(count_tasks_in_line()).alias("n_history"))

    def dictionaries(self, document: str) -> DataFrame:
        """Return the dictionary entries exported with ``document``."""
        df = self.section(document, *LABELS[document]).withColumn(
            "values", F.from_json("value", "array<string>")
        )
        return df.select(
            F.col("section").alias("dictionary_name"),
            *_cast_fields({"code": "int", "label": "string"}),
        )

    def case_cards(self) -> DataFrame:
        """Return the cases with their labels decoded."""
        return decode(
            self.coded_cases(),
            materialize_for_join(self.dictionaries(CASES)),
            LABELS[CASES],
            [CASE],
        )

    def history(self, case_id: int | None = None) -> DataFrame:
        """Return decoded tasks for all cases, or only for ``case_id`` if given, reading just its shard."""
        if case_id is None:
            tasks_df = self.coded_tasks()
        else:
            shards = json.loads(self.section(TASKS, "layout").first()["value"])[
                "shards"
            ]
            shard_export = Export(self.lines.where(F.col("shard") == case_id % shards))
            tasks_df = shard_export.coded_tasks().where(F.col(CASE) == case_id)
        return decode(
            tasks_df,
            materialize_for_join(self.dictionaries(TASKS)),
            LABELS[TASKS],
            [CASE, STEP],
        )

    def group_stats(self) -> DataFrame:
        """Return the rank and statistics of each work group."""
        mean_fields = ", ".join(
            f"{name} {DISPLAY_NUMBER_TYPE}" for name in ("ah", "ad", "ahs", "ads")
        )
        record = F.from_json(
            "value",
            f"g string, rank_no int, nt bigint, ntr bigint, gps bigint, {mean_fields}",
        )
        return self.section(CASES, "grupos").select(F.inline(F.array(record)))

    def report(self, warn_bytes: int = WARN_BYTES) -> DataFrame:
        """Return entry and byte counts per section, including empty ones. Warn if the total exceeds ``warn_bytes``."""
        line_sizes_df = self.lines.where(
            ~F.col("section").isin("header", "layout")
        ).select(
            F.col("document").alias("document_name"),
            F.col("section").alias("section_name"),
            F.when(F.col("section") == "x", count_tasks_in_line())
            .otherwise(1)
            .alias("n_entries"),
            (F.octet_length("value") + 1).alias("n_bytes"),
        )
        expected_sections = [
            one_row(line_sizes_df.sparkSession).select(
                F.lit(document).alias("document_name"),
                F.explode(F.lit(list(names))).alias("section_name"),
            )
            for document, names in SECTIONS.items()
        ]
        section_sizes_df = materialize(
            union_all([line_sizes_df, *expected_sections])
            .groupBy("document_name", "section_name")
            .agg(
                F.sum("n_entries").alias("n_entries"), F.sum("n_bytes").alias("n_bytes")
            )
            .fillna(0)
        )
        section_sizes = section_sizes_df.collect()
        total_bytes = sum(row.n_bytes for row in section_sizes)
        log.info(
            "exported %d bytes: %s", total_bytes, sorted(map(tuple, section_sizes))
        )
        if total_bytes > warn_bytes:
            log.warning(
                "the export holds %.1f MB, more than a browser loads comfortably",
                total_bytes / 2**20,
            )
        return section_sizes_df


def as_section(
    df: DataFrame,
    document: str,
    section: str | Column,
    line: Column,
    shard: Column | int = 0,
) -> DataFrame:
    """Project each row to an output line with its document, section and shard partition columns."""
    return df.select(
        F.lit(document).alias("document"),
        F.lit(section).alias("section"),
        F.lit(shard).cast("int").alias("shard"),
        line.alias("value"),
    )


def parse_case_id() -> Column:
    """Extract the case ID from the first JSON field of a history line."""
    return F.substring_index(F.substring_index("value", ",", 1), ":", -1).try_cast(
        "bigint"
    )


def count_tasks_in_line() -> Column:
    """Count the tasks in a history line. Counting brackets is safe because tasks hold only numbers and timestamps."""
    return F.octet_length("value") - F.octet_length(F.replace("value", F.lit("["))) - 1


def _history_lines(steps: DataFrame) -> DataFrame:
    sorted_tasks = F.sort_array(F.collect_list(F.struct(STEP, "task")))["task"]
    serialized_df = steps.select(
        CASE, STEP, block_filter_pushdown(_json_array(TASK_FIELDS)).alias("task")
    )
    by_line = serialized_df.groupBy(
        CASE, integer_divide(F.col(STEP) - 1, STEPS_PER_LINE).alias("line")
    )
    return by_line.agg(
        F.min(STEP).alias("first_step"), F.array_join(sorted_tasks, ",").alias("tasks")
    )


def _layout_section(
    spark: SparkSession, document: str, fields: Mapping[str, str], shards: int
) -> DataFrame:
    layout = _json_object(
        F.lit(list(fields)).alias("fields"), F.lit(shards).alias("shards")
    )
    return as_section(one_row(spark), document, "layout", layout)


def _summary(kpis: DataFrame, sources: Sequence[str]) -> DataFrame:
    header = _json_object(
        F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("ts"),
        F.lit(list(sources)).alias("src"),
        F.format_string(
            "Trámites con ubicación registrada: %s de %s.", "gps", "n"
        ).alias("nota_geo"),
    )
    lines_by_section = F.create_map(
        F.lit("header"), header, F.lit("kpis"), _json_object(*kpis.columns)
    )
    return as_section(
        kpis.select(F.explode(lines_by_section)), CASES, F.col("key"), F.col("value")
    )


def _dictionary_sections(dictionaries: Dictionaries, document: str) -> DataFrame:
    entries_df = dictionaries.entries.where(
        F.col("dictionary_name").isin(*LABELS[document])
    )
    line = F.to_json(
        F.array(F.col("code").cast("variant"), F.col("label").cast("variant"))
    )
    return as_section(entries_df, document, F.col("dictionary_name"), line)


def _json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _json_array(fields: Mapping[str, str]) -> Column:
    """Serialize numbers and formatted timestamps as a JSON array. Labels are encoded, so no escaping is needed."""

    def to_json_literal(name: str, dtype: str) -> Column:
        text = (
            F.concat(F.lit('"'), name, F.lit('"'))
            if dtype == "string"
            else F.col(name).cast("string")
        )
        return F.coalesce(text, F.lit("null"))

    return F.concat(
        F.lit("["),
        F.concat_ws(",", *(to_json_literal(*field) for field in fields.items())),
        F.lit("]"),
    )


def _cast_fields(fields: Mapping[str, str]) -> list[Column]:
    return [
        F.col("values")[index].cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(fields.items())
    ]
