"""Tests for work group rule precedence and the group map. All person names are fictitious."""

import pytest

from caseflow.operators.heavy_hitters import HeavyHitters
from caseflow.operators.privacy import find_rows_with_person_names
from caseflow.operators.quality import QualityError, require_same_count
from caseflow.operators.rules import RuleSet
from caseflow.operators.staging import stage_tasks
from caseflow.operators.work_groups import (
    assign_groups,
    classify_raw_tasks,
    classify_work_group,
    group_map,
    build_signer_lookup,
    normalize_group,
    suggest_rules,
)
from tests.support import (
    make_df,
    eval_expression,
    physical_plan,
    make_task,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("spark")

RULES = [
    (9, "override", "sellar", None, "weaker"),
    (1, "override", "sellar", None, "overridden"),
    (2, "fallback", "visita de campo", None, "fallen back"),
    (4, "contains", "campo", None, "weaker"),
    (3, "contains", "de campo", None, "contained"),
    (5, "process", "cerrar", "quejas y reclamos", "by process"),
]
RULE_KINDS = ("override", "fallback", "contains", "process")
GROUP_MAP_SCHEMA = (
    "tramite_id bigint, tarea_orden bigint, tarea_norm string, grupo_sgc string"
)


def rules(n_more_rules: int = 0) -> RuleSet:
    extra_rules = [
        (10 + n, RULE_KINDS[n % 4], f"paso {n}.", "otro", f"group {n}")
        for n in range(n_more_rules)
    ]
    return RuleSet(make_df("group_rules", RULES + extra_rules))


def run_classification(*tasks, n_more_rules: int = 0):
    signers_df = make_df(
        "signers",
        [
            ("Ana Pruébez", 2, "weaker"),
            ("ANA  PRUEBEZ", 1, "signed"),
            (" ", 1, "nobody"),
        ],
    )
    return classify_raw_tasks(
        make_df("permit_tasks", tasks),
        rules(n_more_rules),
        build_signer_lookup(signers_df),
    )


@pytest.mark.parametrize("n_more_rules", [0, 25_000])
def test_classification_steps_apply_in_precedence_order(n_more_rules):
    cases = [
        (make_task(1, name="SELLAR", estadosgc="Usuario"), "overridden", "override"),
        (
            make_task(2, name="Firmas", funcionario="ana pruebez", estadosgc="Usuario"),
            "signed",
            "signer",
        ),
        (
            make_task(
                3,
                name="Visita de campo",
                funcionario="ana pruebez",
                estadosgc="Otra  área",
            ),
            "Otra área",
            "unit",
        ),
        (
            make_task(4, name="Visita de campo", estadosgc="nan"),
            "fallen back",
            "fallback",
        ),
        (make_task(5, name="Otra visita de campo"), "contained", "contains"),
        (
            make_task(6, name="Cerrar", procesotarea="Quejas-y-Reclamos"),
            "by process",
            "process",
        ),
        (make_task(7, name="Cerrar", procesotarea="Quejas"), "Sin grupo", "none"),
        (make_task(8, name="Firmas", funcionario=""), "Sin grupo", "none"),
    ]
    result_df = run_classification(
        *(row for row, *_ in cases), n_more_rules=n_more_rules
    )
    assert collect_sorted(result_df, "fila", "grupo_sgc", "decided_by") == [
        (row["fila"], *rest) for row, *rest in cases
    ]
    assert "funcionario" not in result_df.columns
    assert "pruebez" not in physical_plan(result_df).lower()


def test_contains_rule_is_consistent_for_heavy_hitters_and_other_names():
    names = ["Ir de campo", "IR DE CAMPO", "Nada", "NADA", None]
    tasks_df = stage_tasks(
        make_df(
            "permit_tasks",
            [make_task(number, name=name) for number, name in enumerate(names)],
        )
    )
    heavy_hitters = HeavyHitters(
        len(names), {"tarea_nombre": ["Ir de campo", "Nada"], "estado_sgc": []}, {}
    )
    result_df = classify_work_group(tasks_df, rules(), common=heavy_hitters)
    assert [group for _, group in collect_sorted(result_df, "fila", "grupo_sgc")] == [
        "contained"
    ] * 2 + ["Sin grupo"] * 3
    assert result_df.columns == [
        *tasks_df.columns,
        "tarea_norm",
        "grupo_sgc",
        "decided_by",
    ]


def test_applies_last_rules_of_large_rule_set():
    names = ["Paso 24996.", "Paso 24997.", "El paso 24998. Fin", "Paso 24999."]
    result_df = run_classification(
        *(make_task(n, name=name, procesotarea="Otro") for n, name in enumerate(names)),
        n_more_rules=25_000,
    )
    assert collect_sorted(result_df, "grupo_sgc", "decided_by") == [
        (f"group {24_996 + n}", kind) for n, kind in enumerate(RULE_KINDS)
    ]


def test_normalize_group_is_idempotent():
    expected = {
        "AMBIENTAL: gestión jurídica y gestión control": "Gestión Control - Ambiental",
        "Gestión Jurídica–Ambiental": "Gestión Jurídica - Ambiental",
        "gestion (usuario)": "Usuario",
        " Gestión\tJurídica – Otra ": "Gestión Jurídica - Otra",
        "None": None,
        " ": None,
    }
    assert eval_expression(normalize_group("value"), expected) == expected
    assert eval_expression(normalize_group("value"), expected.values()) == {
        group: group for group in expected.values()
    }


def test_group_map_keeps_first_row_per_normalized_key():
    rows = [
        make_task(5, order=1, name="revisión", estadosgc="B"),
        make_task(2, order=1, name=" REVISION", estadosgc="A"),
    ]
    assert collect_sorted(group_map(run_classification(*rows))) == [
        (1, 1, "revision", "A")
    ]


def test_assign_groups_prefers_stale_map_matches_null_keys_and_falls_back_to_rules():
    tasks_df = stage_tasks(
        make_df(
            "permit_tasks",
            [
                make_task(1, case=None, name="Sellar"),
                make_task(2, name="Sellar"),
                make_task(3),
            ],
        )
    )
    lookup_df = make_df(
        GROUP_MAP_SCHEMA, [(None, 1, "sellar", "stale"), (1, 2, "sellar", " ")]
    )
    assert collect_sorted(
        assign_groups(tasks_df, rules(), lookup_df), "fila", "grupo_sgc", "from_map"
    ) == [
        (1, "stale", True),
        (2, "overridden", False),
        (3, "Sin grupo", False),
    ]
    assert collect_sorted(
        assign_groups(tasks_df, rules()), "fila", "grupo_sgc", "from_map"
    )[0] == (1, "overridden", False)


def test_duplicate_group_map_key_fails_row_count_check():
    tasks_df = stage_tasks(make_df("permit_tasks", [make_task(1)]))
    assigned_df = assign_groups(
        tasks_df,
        rules(),
        make_df(GROUP_MAP_SCHEMA, [(1, 1, "revisar", "A"), (1, 1, "revisar", "B")]),
    )
    with pytest.raises(QualityError, match="1 rows into 2"):
        require_same_count(tasks_df, assigned_df, "attaching")


def test_suggest_rules_measures_edit_distance_in_characters():
    names = ["Selar", "selar", "sellar 🌳", "sellarxxxx", "", "Sellar"]
    suggestions_df = suggest_rules(
        run_classification(*(make_task(n, name=name) for n, name in enumerate(names))),
        rules(),
    )
    assert collect_sorted(suggestions_df) == [
        ("selar", 2, 1, 1, "overridden", 1),
        ("sellar 🌳", 1, 1, 1, "overridden", 2),
        ("sellarxxxx", 1, 1, None, None, None),
    ]


def test_person_names_match_as_whole_words_anywhere_in_text():
    people_df = make_df(
        "name string",
        [
            ("Ana Pruébez",),
            ("ana pruebez",),
            ("Ana Pruébez Falsa",),
            ("Solo",),
            (None,),
        ],
    )
    notes = [
        "x " * 20_000 + "ANA-PRUEBEZ, falsa; ana pruébez",
        "Mariana Pruébez",
        "Solo ana",
        None,
        "ana pruebez",
    ]
    matches_df = find_rows_with_person_names(
        make_df("fila int, note string", enumerate(notes)), "note", people_df
    )
    assert collect_sorted(matches_df) == [(0, 2), (4, 1)]
