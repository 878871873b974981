"""Synthetic edge-case input tables. Small value ranges produce many ties, nulls and duplicates."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from causebridge.queries import inputs
from causebridge.schema import AGE_BANDS
from tests.support import (
    edit,
    entry,
    utc_datetime,
    make_sheet_rows,
    make_workbook,
    write_file,
)

DICTIONARY = [
    entry(1, "Gripe", "1E32", "LUNG"),
    entry(2, "Gripe común (J09-J11)", "1E32", "LUNG"),
    entry(3, "Tos", "CA00", "LUNG"),
    entry(4, "Tos seca", "CA00", "LUNG", residual=True)
    | {"grupo_epidemiologico": "OTHER"},
    entry(5, "Ictus", "8B20", "HEART") | {"grupo_epidemiologico": "NERVE"},
    entry(6, "Infarto", "BA41", "HEART"),
    entry(7, "Sin código", "ZZ99", "LOOSE"),
    entry(8, "Sin título", "ZZ99", "ALSO LOOSE"),
    entry(9, "Ánimo", "06", "MIND"),
    entry(10, "Suma pulmón", "12", "LUNG", total=True),
    entry(11, "Total pulmón", "13", "LUNG", total=True, residual=True),
    entry(12, "Suma corazón", "11", "HEART", total=True),
    entry(13, "Consultas", "OP00", "DESK", total=True),
    entry(14, "Traslados", "OP00", "DESK"),
    entry(15, " - gripe (x)", "CA00", "LUNG"),
    entry(16, "TOS", "CA00", "LUNG"),
    entry(17, None, "CA00"),
    entry(18, "J12 Tos", "CA00"),
    entry(19, "Tos, seca", "PAD1", "LUNG"),
]
TIMESTAMPS = [
    utc_datetime(year, month, 1) for year in range(2019, 2027) for month in (1, 7)
]
EDITS = [
    edit(1, TIMESTAMPS[3], "delete", 1, "Gripe", "1E32"),
    edit(3, TIMESTAMPS[5], "upsert", 3, "Tos", "BA41", "LUNG"),
    edit(2, TIMESTAMPS[5], "upsert", 3, "Tos", "8B20", "LUNG"),
    edit(4, TIMESTAMPS[8], "upsert", 1, "Gripe", "1E32", "LUNG", residual=True),
    edit(5, TIMESTAMPS[2], "upsert", 30, "Gripe comun", "1E32", "LUNG"),
    edit(6, TIMESTAMPS[9], "upsert", 6, "Ictus", "BA41", "HEART"),
    edit(7, TIMESTAMPS[10], "delete", 5, "Ictus", "8B20"),
    edit(8, TIMESTAMPS[11], "propose", 9, "Ánimo", "CA00"),
    edit(9, TIMESTAMPS[4], "delete", 99, "Nada", "CA00"),
    edit(10, TIMESTAMPS[6], "upsert", 14, None, "OP00"),
]
SHEET = [
    ("LOST", "- - Before any chapter", "category", None, 1, "True", "False"),
    (None, "- Infections", "chapter", "01", 1, "False", "False"),
    ("1E32", "-\xa0- Gripe grave", "category", "01", 2, "False", "False", "r/1", "f/1"),
    (None, "Mind", "chapter", "06", 1),
    (None, "Heart", "chapter", "11", 1),
    (None, "Heart again", "chapter", "11", 1),
    (" \xa0", "- Block", "block", "11", 300),
    (
        "BA41",
        "- - - Infarto - agudo",
        "category",
        "11",
        255,
        "TRUE",
        "untrue",
        "r/2",
        "f/2",
    ),
    ("BA41", "- - Second of its code", "category", "12", 0, "1", None),
    ("8B20", None, "category", "08", None, None, None, "r/3", None),
    (None, None, "chapter", "12", 1),
    ("CH", "Coded chapter", "chapter", None, 1, "false", "false"),
    ("CA00", "- Tos", "Chapter", "12", 1, " true", "False", "r/4", "f/4"),
    (" PAD1", "- - Padded", None, "12", 1, "true", "true"),
]
DRAFT = [
    *SHEET[:2],
    ("1E32", "- Gripe grave", "category", "12", 2, "TRUE", "False", "r/9", "f/1"),
    *SHEET[3:7],
    ("BA51", "- Infarto", "category", "11", 256, "true", "false", "r/7", "f/2"),
    ("BA50", "Infarto - agudo", "category", None, -1, "true", "false", "r/8", "f/2"),
    ("BA50", None, "category", "77"),
    *SHEET[10:],
    (None, "Lungs", "chapter", "12", 1),
]
LABELS = [item["glosa_original"] for item in DICTIONARY] * 3 + [
    *(
        "",
        " - ",
        "(nota)",
        "Gripe comun",
        "GRIPE  COMÚN",
        "Gripe\xa0común J10.1",
        "Tos. seca",
    ),
    *(
        "Tos j12",
        "TOS20 leve",
        "Tos (A00-B99) A00-B99 U07.12",
        "Tos (J12",
        "\t- Ictus",
        "Ictsu",
    ),
    *(
        "Infarto I21\n",
        "Infarto I21\rx",
        "Tos \N{AMBULANCE}",
        "Nuevo",
        "nuevo",
        "Tos" + " y" * 900,
    ),
]


def _generate_records(rng: Random, count: int) -> list[dict]:
    choice = rng.choice
    dates = [
        date(2019, 1, 1) + timedelta(weeks=9 * n, days=d)
        for n in range(41)
        for d in (0, 1, 3)
    ]
    dates += [None] * 6 + [date(1970, 1, 1), date(2099, 1, 1)]
    dates += [date(2018, 12, 31), date(2025, 12, 31)]
    return [
        {
            "registro_id": rng.randrange(900),
            "formulario_id": choice([None, *[7] * 30, *range(60)]),
            "establecimiento": choice([None, 1, 1, 1, 1, 2, 3, choice(range(4, 40))]),
            "tipo_establecimiento": choice([None, "Hospital", "hospital "]),
            "zona": choice([None, "", "Norte", "Sur"]),
            "fecha": choice(dates),
            "glosa_causa": choice(LABELS),
            "total": choice([None, -1, 0, 0, 1, 2, 3, 999]),
            **{band: choice([None, 2**31 - 1, *[0, 1] * 9]) for band in AGE_BANDS},
            "recibido_en": choice(TIMESTAMPS) - timedelta(microseconds=choice([0, 1])),
        }
        for _ in range(count)
    ]


def tables() -> dict[str, list[dict]]:
    rng = Random(1)
    choice = rng.choice
    records = _generate_records(rng, 1200)
    records += [
        row | {"recibido_en": choice(TIMESTAMPS)}
        for row in records[:60] + records[:1] * 200
    ]
    records += records[40:100] + [records[0] | {"edad_0": None, "edad_1_4": 5}]
    records += [records[0] | {"edad_0": 5, "edad_1_4": None}]
    actions = ["upsert", "upsert", "delete", "DELETE ", None]
    corrections = [
        {
            "correccion_id": correction_id,
            "corregido_en": choice(TIMESTAMPS[6:9]),
            "accion": choice(actions),
        }
        | row
        | {"registro_id": rng.randrange(860, 920)}
        for correction_id, row in enumerate(_generate_records(rng, 150))
    ]
    reviews = [
        {
            "revision_id": review_id,
            "glosa_causa": choice(LABELS[-24:]),
            "codigo_asignado": choice([None, "CA00", "CA00", "1E32"]),
            "revisor_id": choice([None, 1, 2]),
            "revisado_en": choice(TIMESTAMPS),
        }
        for review_id in range(90)
    ]
    uploads = [
        make_workbook(*SHEET),
        make_workbook(*SHEET),
        make_workbook(*DRAFT),
        None,
        b"",
    ]
    return {
        inputs.RECORDS: rng.sample(records, len(records)),
        inputs.CORRECTIONS: corrections + corrections[:20],
        inputs.DICTIONARY: DICTIONARY[::-1],
        inputs.EDITS: EDITS,
        inputs.REVIEWS: reviews + reviews[:25],
        inputs.SHEET: make_sheet_rows(*SHEET)[::-1],
        inputs.DRAFT: make_sheet_rows(*DRAFT)[::-1],
        inputs.WORKBOOKS: [
            {
                "workbook_id": n,
                "file_name": "a.xlsx",
                "published_at": TIMESTAMPS[0],
                "content": upload,
            }
            for n, upload in enumerate(uploads)
        ],
    }


def write_tables(output_dir: Path, **overrides: list[dict]) -> None:
    for name, rows in (tables() | overrides).items():
        write_file(output_dir / f"{name}.parquet", inputs.TABLES[name], rows)
