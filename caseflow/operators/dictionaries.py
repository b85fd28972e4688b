"""Dictionary encoding: replace repeated labels with small integer codes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import trim_whitespace
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.ordering import with_row_number
from caseflow.operators.sizing import coalesce_if_small
from caseflow.sources.workspace import materialize

_ENTRY_KEY = ["dictionary_name", "label"]
_BYTES_PER_ENTRY = 48


class DictionarySpec(NamedTuple):
    """The dictionary that encodes a column, and an optional function that converts its raw values to labels."""

    dictionary: str
    label: Callable[[Column], Column] = lambda text: text


class DictionarySource(NamedTuple):
    """Input rows, an ascending integer sort key and a spec per text column. Sources must not share text columns."""

    rows: DataFrame
    order: Column
    feeds: Mapping[str, DictionarySpec]


@dataclass(frozen=True)
class Dictionaries:
    """Named dictionaries, stored as a lookup from (``column``, ``text``) to ``dictionary_name``, ``code`` and ``label``.

    Labels are computed only for distinct values, and rows are encoded by joining on the raw text. Free text can make
    a dictionary as large as the data, so each is broadcast only if its measured size is small enough.
    """

    spellings: DataFrame

    @classmethod
    def from_scans(cls, sources: Sequence[DictionarySource]) -> "Dictionaries":
        """Assign zero-based codes to the trimmed, non-blank labels, in order of first occurrence across ``sources``."""
        occurrence_dfs = [
            _find_first_occurrences(source, source_index)
            for source_index, source in enumerate(sources)
        ]
        occurrences = coalesce_if_small(materialize(union_all(occurrence_dfs)))
        first_occurrences = (
            occurrences.where(F.col("label") != "")
            .groupBy(*_ENTRY_KEY)
            .agg(F.min("seen").alias("seen"))
        )
        numbered_df = with_row_number(
            first_occurrences, ["seen", "label"], "number", within=["dictionary_name"]
        )
        codes = numbered_df.select(
            *_ENTRY_KEY, (F.col("number") - 1).cast("int").alias("code")
        )
        lookup_df = balanced_join(
            occurrences.drop("seen"), codes, _ENTRY_KEY, "inner", row_id=["text"]
        )
        return cls(coalesce_if_small(materialize(lookup_df, "column")))

    @property
    def entries(self) -> DataFrame:
        """One row per dictionary and code, with its label."""
        return self.spellings.select("dictionary_name", "code", "label").distinct()

    def encode(
        self, df: DataFrame, specs: Mapping[str, DictionarySpec], row_id: Sequence[str]
    ) -> DataFrame:
        """Replace each text column with a code column named after its dictionary. Blank labels are encoded as null."""
        encoded_df = df
        for column, spec in specs.items():
            codes = (
                self.spellings.where(F.col("column") == column)
                .select("text", "code")
                .toDF(column, spec.dictionary)
            )
            size_bytes = self._sizes.get(column, 0)
            encoded_df = balanced_join(
                encoded_df,
                codes,
                [column],
                row_id=row_id,
                facts_bytes=size_bytes,
                keys_from=df,
            )
        return encoded_df.drop(*specs)

    @cached_property
    def _sizes(self) -> dict[str, int]:
        size_bytes = F.sum(
            F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ENTRY
        )
        return dict(self.spellings.groupBy("column").agg(size_bytes).collect())


def decode(
    df: DataFrame,
    entries: DataFrame,
    label_columns: Mapping[str, str],
    row_id: Sequence[str],
) -> DataFrame:
    """Replace code columns with labels, keeping column order. ``label_columns`` maps dictionary names to output names."""
    decoded_df = df
    for name, column in label_columns.items():
        lookup_df = (
            entries.where(F.col("dictionary_name") == name)
            .select("code", "label")
            .toDF(name, column)
        )
        decoded_df = balanced_join(
            decoded_df, lookup_df, [name], row_id=row_id, keys_from=df
        )
    return decoded_df.select(*(label_columns.get(name, name) for name in df.columns))


def _find_first_occurrences(source: DictionarySource, source_index: int) -> DataFrame:
    """Return each distinct value of the source's text columns with its label and first occurrence (``seen``)."""
    column_values = (
        F.struct(F.lit(column).alias("column"), F.col(column).alias("text"))
        for column in source.feeds
    )
    entries = (
        F.when(
            F.col("column") == column,
            F.array(F.lit(spec.dictionary), trim_whitespace(spec.label(F.col("text")))),
        )
        for column, spec in source.feeds.items()
    )
    first_seen = F.struct(
        F.lit(source_index).alias("turn"),
        F.min("position").cast("decimal(38,0)").alias("position"),
    )
    return (
        source.rows.select(source.order.alias("position"), *source.feeds)
        .select("position", F.inline(F.array(*column_values)))
        .groupBy("column", "text")
        .agg(first_seen.alias("seen"))
        .withColumn("entry", F.coalesce(*entries))
        .select(
            "column",
            "text",
            "seen",
            *(
                F.col("entry")[index].alias(name)
                for index, name in enumerate(_ENTRY_KEY)
            )
        )
    )
