"""Tables for the map dashboard, derived from the gold layer with the task rows grouped and sorted only once."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import label_stage, title_es
from caseflow.operators import cards, kpis
from caseflow.operators.dictionaries import (
    Dictionaries,
    DictionarySpec,
    DictionarySource,
)
from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.layout import ByCase
from caseflow.operators.quality import QualityError
from caseflow.operators.steps import IS_LAST
from caseflow.operators.summary import (
    CARD_ATTRIBUTES,
    SUMMARY_INPUT_COLUMNS,
    case_summary,
)
from caseflow.settings import CASE, POSITION, STEP, TASK_END, TASK_START, WORK_GROUP
from caseflow.sources.case_tables import materialize_by_case
from caseflow.sources.workspace import materialize

# Maps each text column to the dictionary that encodes it. Cases and tasks share 'g' and 'a'.
CARD_DICTIONARY_SPECS = {
    "municipio": DictionarySpec("m"),
    "grupo": DictionarySpec("g"),
    "unidad": DictionarySpec("a"),
    "clase": DictionarySpec("c"),
    "estado": DictionarySpec("e"),
    "origen": DictionarySpec("o"),
}
STEP_DICTIONARY_SPECS = {
    "tarea_nombre": DictionarySpec("n", title_es),
    WORK_GROUP: DictionarySpec("g"),
    "agrupacion_sgc": DictionarySpec("a", label_stage),
    "proceso": DictionarySpec("p", title_es),
    "estado_tarea": DictionarySpec("et", title_es),
}
_GROUP_DICTIONARY_SPECS = {"ranked_group": DictionarySpec("g")}

_STEP_COLUMNS = tuple(
    dict.fromkeys(
        [*SUMMARY_INPUT_COLUMNS, POSITION, TASK_START, TASK_END, *STEP_DICTIONARY_SPECS]
    )
)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard tables, each computed on first access and then read from the shared checkpoint directory.

    ``steps`` is the materialized task mart with work groups and step numbers, and has ``n_steps`` rows. ``common``
    holds its heavy hitters, if available.
    """

    steps: ByCase
    n_steps: int
    places: cards.PlaceLookup
    common: HeavyHitters | None = None

    @classmethod
    def of(
        cls,
        steps: ByCase,
        n_tasks: int,
        places: cards.PlaceLookup,
        common: HeavyHitters | None = None,
    ) -> "Dashboard":
        """Materialize the steps and build the dashboard. Raise ``QualityError`` unless there are ``n_tasks`` rows."""
        card_only_columns = (
            name for name in CARD_ATTRIBUTES if name not in _STEP_COLUMNS
        )
        last_step_values = (
            F.when(F.col(IS_LAST), F.col(name)).alias(name)
            for name in card_only_columns
        )
        columns = [*_STEP_COLUMNS, *last_step_values]
        steps, n_steps = materialize_by_case(
            steps.transform(lambda df: df.select(columns))
        )
        if n_steps != n_tasks:
            raise QualityError(
                f"attaching work groups turned {n_tasks} rows into {n_steps}"
            )
        return cls(steps, n_tasks, places, common)

    @cached_property
    def summary(self) -> DataFrame:
        """The case summary from which the cards, work group statistics and headline KPIs are derived."""
        return materialize(
            self.steps.transform(lambda df: case_summary(df, common=self.common)).rows
        )

    @cached_property
    def case_cards(self) -> DataFrame:
        """One formatted row per case."""
        return materialize(cards.case_cards(self.summary, self.places))

    @cached_property
    def group_stats(self) -> DataFrame:
        """Ranked work group statistics."""
        return kpis.group_stats(self.summary)

    @property
    def headline_kpis(self) -> DataFrame:
        """The headline KPIs as a single row."""
        return kpis.headline_kpis(self.summary, self.places)

    @cached_property
    def dictionaries(self) -> Dictionaries:
        """Dictionaries for all labels, with codes assigned to card labels first, then group labels, then task labels."""
        # Packing (case, step) into one number lets Spark find first occurrences by hash aggregation, without a sort.
        order_key = F.col(CASE).cast("decimal(19,0)") * 10**15 + F.col(STEP)
        return Dictionaries.from_scans(
            [
                DictionarySource(self.case_cards, F.col(CASE), CARD_DICTIONARY_SPECS),
                DictionarySource(
                    self._ranked_groups, F.col("stats.rank_no"), _GROUP_DICTIONARY_SPECS
                ),
                DictionarySource(self.steps.rows, order_key, STEP_DICTIONARY_SPECS),
            ]
        )

    @property
    def coded_groups(self) -> DataFrame:
        """The ranked work groups, with their dictionary codes in column ``i``."""
        encoded_df = self.dictionaries.encode(
            self._ranked_groups, _GROUP_DICTIONARY_SPECS, list(_GROUP_DICTIONARY_SPECS)
        )
        return encoded_df.select(F.col("g").alias("i"), "stats.*")

    @property
    def coded_steps(self) -> ByCase:
        """The formatted tasks of every case, with dictionary-encoded labels."""
        encoded_steps = self.steps.transform(
            lambda df: self.dictionaries.encode(df, STEP_DICTIONARY_SPECS, [CASE, STEP])
        )
        return encoded_steps.transform(
            lambda df: df.withColumns(cards.format_step_metrics())
        )

    @property
    def _ranked_groups(self) -> DataFrame:
        return self.group_stats.select(
            F.col("g").alias("ranked_group"), F.struct("*").alias("stats")
        )
