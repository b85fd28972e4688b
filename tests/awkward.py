"""Small input tables covering edge cases. All names and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta

from caseflow.sources.tables import DATE_COLUMNS, EXTRACT_COLUMNS
from tests.support import ts, make_geom

# No task name mentions this employee, so the name can only leak from the employee column.
UNLISTED_EMPLOYEE = "carla inventada"

_MISSING_VALUES = [None, "", "  ", "\xa0", "nan", "None", "NaT"]
_TEXTS = {
    "tarea": [
        "Auto de Inicio",
        " auto de início ",
        "Auto  de inicio",
        "Actuación Jurídica",
        "Actuación Jurídica",
        "FIRMAS",
        "Firmas\t",
        "Revisar plano",
        "revisar  PLANO",
        "Revisar plnao",
        "Sellar – copia",
        "Cerrar",
        "Visita de campo 🌳",
        'Llamar a Ana-Pruébez, "ya"\r\no a\\ Beto Ficticio',
    ],
    "estadosgc": [
        "Usuario",
        "GESTIÓN  documental",
        "Ambiental – gestión control",
        "Otra\xa0área",
        "otra área",
        "*",
    ],
    "procesotarea": ["Estudio de permisos", "ESTUDIO-DE-PERMISOS", "Quejas"],
    "procesotramite": ["de la a/a la de", "-el río", "Quejas"],
    "agrupacion": ["Ingreso", "sin agrupación", "USUARIO"],
    "clasificacionpermiso": ["Concesión de AGUAS", "Poda", "*"],
    "tipotramite": ["Nuevo", "Renovación"],
    "estadotramite": ["En curso", "TERMINADO"],
    "estadotarea": ["Terminada", "terminada ", "Pendiente"],
    "decision": ["Concede", "Niega"],
    "grupo": ["2021-OBRA EN LA RIBERA", "2021 – el pozo", "2021-", "SIN_GRUPO", "N/A"],
    "municipio": [
        "M05 - TOLMIRA",
        "m1:tolmirá",
        "M7—",
        "- . -",
        "fuera del área METROPOLITANA",
        "san  de la vega",
    ],
    "funcionario": [
        "ANA PRUEBEZ",
        "ana  pruébez",
        "Beto Ficticio",
        "Solo",
        UNLISTED_EMPLOYEE,
    ],
    "latitud": ["6.25", " 6.6 ", "5.9", "6,2", "0", "6.2d", "1e999", "6.2501"],
    "longitud": ["-75.5", "-75.7", "-7.55E1", "6.2"],
    "latitudvisita": ["6.3", "NaN"],
    "longitudvisita": ["-75.3", "-75.29"],
}
_TIMESTAMPS = [
    None,
    ts("1969-12-31 19:00:00.25"),
    ts("2018-01-01 06:00"),
    ts("2023-12-29 16:00"),
    ts("2024-01-08 06:00:00.000001"),
    ts("2024-01-10 07:30"),
    ts("2024-01-10 08:00:00.9"),
    ts("2024-01-10 08:00:01.1"),
    ts("2024-01-13 12:00"),
    ts("2024-01-31 17:30"),
    ts("2024-02-01 00:00"),
    ts("2024-03-10 02:30"),
    ts("2026-07-01 12:00"),
    ts("2031-05-05 09:15:59"),
]
_DATE_ENCODERS = [
    lambda dt: dt.isoformat(" "),
    lambda dt: f"{(dt - datetime(1899, 12, 30)) / timedelta(days=1):.8f}",
    lambda dt: str((dt - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000),
    lambda dt: str((dt - datetime(1970, 1, 1)) // timedelta(milliseconds=1)),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables from combinations of low-cardinality values, so ties, duplicates and nulls are common."""
    rng = random.Random(seed)
    square = [
        (4_700_000, 2_230_000),
        (4_740_000, 2_230_000),
        (4_740_000, 2_270_000),
        (4_700_000, 2_270_000),
    ]
    return {
        "permit_tasks": [_random_task(rng, 3 * i) for i in range(400)],
        "extract_rows": [
            _to_extract_row(rng, _random_task(rng, i), i % 5 + 1) for i in range(400)
        ],
        # Extract 5 is not listed, extract 9 has no rows, and extracts 2 and 4 share a cutoff.
        "extract_files": [
            (
                extract_id,
                "tareas.csv",
                ts(f"2026-0{month}-01"),
                ts(f"2026-06-{30 - extract_id}"),
                list(EXTRACT_COLUMNS),
            )
            for extract_id, month in ((1, 1), (2, 3), (3, 2), (4, 3), (9, 5))
        ],
        "nonworking_days": [
            {"id_nolaboral": i, "d_dia": ts(day), "weekday_num": 1}
            for i, day in enumerate(
                [
                    "2024-01-01 23:59",
                    "2024-01-08",
                    "2024-01-13",
                    "2024-01-31",
                    "2026-07-01",
                ]
            )
        ],
        "group_rules": [
            (7, "override", "sellar - copia", None, "Usuario"),
            (2, "override", "sellar - copia", None, "Gestión documental"),
            (3, "fallback", "revisar plano", None, "Atención al usuario"),
            (4, "contains", "de campo", None, "Gestión Control - Ambiental"),
            (5, "contains", ".*", None, "Usuario"),
            (
                6,
                "process",
                "cerrar",
                "estudio de permisos",
                "Gestión Jurídica - Ambiental",
            ),
            (1, "process", "cerrar", None, "Usuario"),
            (8, "retired", "cerrar", None, "Usuario"),
        ],
        "signers": [
            *[("Ana Pruébez", 2, "Usuario"), (" ana pruebez", 1, "Firmantes")] * 2,
            (UNLISTED_EMPLOYEE, 1, "Usuario"),
            ("nan", 1, "Nadie"),
        ],
        "place_names": [("tolmira", "Tolmira")],
        "municipality_shapes": [
            (1, "Tolmira", None, make_geom("Polygon", [[*square, square[0]]])),
            (2, None, None, None),
        ],
        "river_shapes": [
            (1, None, "None", None, make_geom("LineString")),
            (2, 1, None, None, make_geom("LineString", [[]])),
        ],
    }


def _random_task(rng: random.Random, row_id: int) -> dict:
    return {
        "fila": row_id,
        "codtramite": rng.choice([7, rng.randrange(-3, 40)]),
        "orden": rng.randrange(-1, 5),
        "codtarea": rng.choice([None, 1, 2]),
        **{
            name: rng.choice(_MISSING_VALUES if rng.random() < 0.3 else texts)
            for name, texts in _TEXTS.items()
        },
        **{name: rng.choice(_TIMESTAMPS) for name in DATE_COLUMNS},
    }


def _to_extract_row(rng: random.Random, task: dict, extract_id: int) -> dict:
    """Encode a task as a raw row. Extract 4 mixes date encodings and has invalid keys; the rest use one encoding each."""
    row = {name: None if value is None else str(value) for name, value in task.items()}
    for name in DATE_COLUMNS:
        encode = (
            rng.choice(_DATE_ENCODERS)
            if extract_id == 4
            else _DATE_ENCODERS[extract_id % 4]
        )
        row[name] = encode(task[name]) if task[name] else rng.choice([None, " "])
    for name in ("codtramite", "orden"):
        invalid_keys = (
            [None, "7.5", "#REF!"] if extract_id == 4 and rng.random() < 0.3 else []
        )
        row[name] = rng.choice(
            [row[name], f" {row[name]}.0", f"{row[name]}0e-1", *invalid_keys]
        )
    return {**row, "fila": task["fila"], "extract_id": extract_id}
