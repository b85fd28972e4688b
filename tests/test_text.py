"""Test text normalization for keys and labels. The misspelled and badly spaced strings are synthetic test data."""

import re
import unicodedata
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions import labels, text
from caseflow.operators.cards import build_place_lookup, with_municipality_label
from caseflow.operators.heavy_hitters import heavy_hitters
from caseflow.operators.memo import with_memoized
from tests.support import make_df, eval_expression, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

_FRAGMENTS = [
    "de",
    "LA",
    "y",
    "Río",
    "ÑU",
    "é",
    "nan",
    "ß",
    "º",
    "Ǻ",
    "й",
    "ά",
    "🌳",
    *"(/-– \t\n\xa0\u2003",
]
texts = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=8).map("".join),
    min_size=100,
    max_size=100,
)
fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@fast_settings
@given(texts)
def test_fold_text_matches_unicode_decomposition(values):
    def reference_fold_text(value: str) -> str:
        if value.strip().lower() == "nan":
            return ""
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", value)
            if unicodedata.category(char) != "Mn"
        )
        return " ".join(unaccented.replace("–", "-").split()).lower()

    assert eval_expression(text.fold_text("value"), values) == {
        value: reference_fold_text(value) for value in values
    }


def test_strip_accents_treats_composed_and_decomposed_forms_equally():
    chars = (
        char
        for char in map(chr, range(0x30000))
        if not unicodedata.is_normalized("NFD", char)
    )
    values = [*map("".join, batched(chars, 50)), "a᭄ُ〮", "a〮͏᭄", "\n한\n"]
    decomposed = [unicodedata.normalize("NFD", value) for value in values]
    unaccented = [
        "".join(char for char in value if unicodedata.category(char) != "Mn")
        for value in decomposed
    ]
    actual = eval_expression(text.strip_accents("value"), values + decomposed)
    assert (
        [actual[value] for value in values]
        == [actual[value] for value in decomposed]
        == unaccented
    )


@fast_settings
@given(texts)
def test_title_case_matches_python_reference(values):
    def reference_title_case(value: str) -> str | None:
        title = list(value.strip().lower())
        for index, word in enumerate(re.finditer(r"[^\s/-]+", "".join(title))):
            if index == 0 or word[0] not in labels.MINOR_WORDS:
                title[word.start()] = title[word.start()].upper()
        return "".join(title) or None

    assert eval_expression(labels.title_es("value"), values) == {
        value: reference_title_case(value) for value in values
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.trimmed_text,
            {"\xa0 a\xa0b\n": "a\xa0b", "nan": "nan", "\t": None, None: None},
        ),
        (
            text.clean_text,
            {"\xa0 a\xa0 b\n": "a  b", " NaT\xa0": "", "nano": "nano", None: ""},
        ),
        (
            text.fold_text,
            {
                "Año  Nº 2 – ÍNDICE": "ano nº 2 - indice",
                "nán": "nan",
                "a \u0301 b": "a b",
            },
        ),
        (
            text.canonical_key,
            {"¿Año Nº2 (flora)?": "ano n 2 flora", "None": "", "...": ""},
        ),
        (
            text.milestone_key,
            {
                " Actuación  Jurídica ": "ACTUACION  JURIDICA",
                "o\u0301\t": "O\u0301\t",
                None: "",
            },
        ),
        (
            labels.title_es,
            {
                "CONCESIÓN DE AGUAS/EL RÍO (FLORA)": "Concesión de Aguas/el Río (flora)",
                "-el": "-El",
            },
        ),
        (
            labels.label_group,
            {
                "SIN_GRUPO": "Sin grupo",
                " n/a": "Sin grupo",
                None: "Sin grupo",
                "nan": "Nan",
            },
        ),
        (
            labels.group_family,
            {
                "2021 – el Pozo": "el Pozo",
                "2021-": "2021-",
                "2021-2022-Poda": "2022-Poda",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function_returns_expected_values(function, expected):
    assert eval_expression(function("value"), expected) == expected


def test_municipality_labels():
    expected = {
        "M05 - ARAGUEL": "Aragüel",
        " m1:aragüel\xa0": "Aragüel",
        "M9 — M1-sal  de la sierra": "M1-Sal  de la Sierra",
        "FUERA DEL ÁREA METROPOLITANA": "Fuera del Área Metropolitana",
        **dict.fromkeys(["- . -", "M3-", " ", None], "Sin municipio"),
    }
    expected["lugar 24999"] = "Nº 24999"
    place_names_df = make_df(
        "place_names",
        [("araguel", "Aragüel"), *((f"lugar {n}", f"Nº {n}") for n in range(25_000))],
    )
    input_df = make_df(
        "typed string, municipio string", [(value, value) for value in expected]
    )
    assert (
        dict(
            collect_sorted(
                with_municipality_label(
                    input_df, build_place_lookup(place_names_df), "typed"
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "known", [[], [("RÍO DE ORO",), (" ",), (" ",), (None,)]], ids=["none", "some"]
)
def test_memoized_result_is_independent_of_cached_values(known):
    input_df = make_df(
        "name string", [("RÍO DE ORO",), ("RÍO DE ORO",), ("el pozo",), (" ",), (None,)]
    )
    derived_columns = {
        "name": (labels.title_es, "name"),
        "trimmed": (text.trimmed_text, "name"),
    }
    result_df = with_memoized(
        input_df,
        derived_columns,
        heavy_hitters(make_df("name string", known), ["name"]),
    )
    assert result_df.columns == ["name", "trimmed"]
    assert (
        collect_sorted(result_df)
        == [(None, None)] * 2
        + [("El Pozo", "el pozo")]
        + [("Río de Oro", "RÍO DE ORO")] * 2
    )


def test_memoization_distinguishes_null_from_empty_string():
    input_df = make_df("name string", [(None,), ("",), ("x",)])
    derived_columns = {
        "shown": (lambda name: F.coalesce(name, F.lit("missing")), "name")
    }
    assert collect_sorted(with_memoized(input_df, derived_columns)) == [
        (None, "missing"),
        ("", ""),
        ("x", "x"),
    ]


def test_long_string_is_processed_without_truncation():
    long_text = "ÁREA" + " DE" * 100_000 + " " * 100_000 + "FIN"
    assert (
        eval_expression(labels.title_es("value"), [long_text])[long_text]
        == "Área" + " de" * 100_000 + " " * 100_000 + "Fin"
    )
    assert (
        eval_expression(text.fold_text("value"), [long_text])[long_text]
        == "area" + " de" * 100_000 + " fin"
    )
