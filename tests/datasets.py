"""Builders for small test datasets. All rows are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallygrove.schemas import (
    CATEGORICAL_COLUMNS,
    CONTACT_FIELDS,
    NUMERIC_COLUMNS,
    TABLE_SCHEMAS,
)

Row = dict[str, Any]

HEADER = ";".join(f'"{name}"' for name in CONTACT_FIELDS.names)

# Synthetic lines, each with one edge case on which the two reports or the two money types disagree.
EDGE_INSTITUTION_LINES = [
    "1;10;Alfa, Lda;111",
    "2;10;Beta;222",
    "3;10;Beta;222",
    "4;xx;Gama;444",
    "5;10;Delta;555",
    "5;10;Delta;555",
    "6;10;;666",
    "7;10;Eta;777",
    "8;10;Teta;",
    "-1;0;Nenhuma;000",
    "9;10;Iota;999",
    "10;10;Kapa;1010",
]
EDGE_EXECUTION_LINES = [
    "100;1;1;0;0;100.50;100.90;01/02/2013;01/02/2013;01/02/2014",
    "101;1;1;0;0;10.50;11.49;01/02/2013;01/02/2013;01/02/2014",
    "102;1;2;0;0;100;150;01/02/2013;01/02/2013;01/02/2014",
    "103;1;3;0;0;100;60;01/02/2013;01/02/2013;01/02/2014",
    "104;1;4;0;0;100;130;01/02/2013;01/02/2013;01/02/2014",
    "105;1;5;0;0;100;101;01/02/2013;01/02/2013;01/02/2014",
    "106;1;6;0;0;100;105;99/99/2013;;",
    "107;1;7;0;0;;105;01/02/2013;;",
    "108;1;7;0;0;100;99999999999;01/02/2013;;",
    "109;1;8;0;0;1;9;01/02/2013;;",
    "110;1;-1;0;0;1;1000;01/02/2013;;",
    "111;1;;0;0;1;1000;01/02/2013;;",
    "112;1;99;0;0;1;1000;01/02/2013;;",
    "113;1;9;0;0;1,000;2,500;01/02/2013;;",
    "114;1;10;0;0;100;100;01/02/2013;;",
]


def make_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[Row]) -> str:
    """Append a Parquet file to ``table_name`` in ``data_dir`` and return the table's path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(table_dir)


def write_data(
    data_dir: Path, tables: Mapping[str, Sequence[Row]], files: int = 3
) -> str:
    """Write every table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        for file_index in range(files):
            append_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_archive_rows(files: Mapping[str, Sequence[str]]) -> list[Row]:
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines)
    ]


def make_execution(
    execution_id: int | None,
    institution_id: int | None,
    contracted: Any,
    paid: Any,
    **fields: Any,
) -> Row:
    amounts = {"valor_contrato": contracted, "valor_total": paid}
    amounts = {
        name: None if amount is None else Decimal(amount)
        for name, amount in amounts.items()
    }
    return {
        "id_execucao": execution_id,
        "id_instituicao": institution_id,
        **amounts,
        **fields,
    }


def make_revision(revision_id: int, day: int, execution: Row) -> Row:
    return {
        "revision_id": revision_id,
        "revised_at": datetime(2025, 1, day),
        **execution,
    }


def make_contact(record_id: int, y: str | None = "no", **fields: Any) -> Row:
    defaults = dict.fromkeys(NUMERIC_COLUMNS, 1.0) | dict.fromkeys(
        CATEGORICAL_COLUMNS, "a"
    )
    return {
        "record_id": record_id,
        "prospect_id": record_id,
        "y": y,
        "duration": "60",
        **defaults,
        **fields,
    }


def format_contact_line(row: Row) -> str:
    def format_field(value: Any) -> str:
        return (
            ""
            if value is None
            else f'"{value}"' if isinstance(value, str) else str(value)
        )

    return ";".join(format_field(row[name]) for name in CONTACT_FIELDS.names)


def make_learnable_contacts(count: int, seed: int = 1) -> list[Row]:
    """Generate contacts likely to subscribe if they are over 70 or accepted before. Other features are noise."""
    rng = random.Random(seed)
    rows = []
    for record_id in range(count):
        fields = {name: float(rng.randrange(50)) for name in NUMERIC_COLUMNS}
        fields |= {name: rng.choice("aabbc") for name in CATEGORICAL_COLUMNS}
        fields["age"] = float(rng.randrange(20, 80))
        fields["poutcome"] = rng.choices(
            ["untried", "accepted", "declined"], [85, 9, 6]
        )[0]
        is_likely = fields["age"] > 70 or fields["poutcome"] == "accepted"
        rows.append(
            make_contact(
                record_id,
                "yes" if rng.random() < (0.8 if is_likely else 0.04) else "no",
                **fields,
            )
        )
    return rows


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate tables from small pools of edge-case values, so nulls, ties and duplicates are frequent."""
    rng = random.Random(seed)
    executions = [_make_edge_case_execution(rng) for _ in range(400)]
    revisions = [
        make_revision(i, rng.randint(1, 3), _make_edge_case_execution(rng))
        for i in range(120)
    ]
    contacts = [_make_edge_case_contact(rng, record_id) for record_id in range(300)]
    unseen_job_rows = [
        make_contact(900, job="astronaut"),
        make_contact(901, job="astronaut", age=None),
    ]
    return {
        "institutions": [_make_edge_case_institution(rng) for _ in range(60)],
        "executions": executions + rng.choices(executions, k=60),
        "execution_revisions": revisions + rng.choices(revisions, k=20),
        "bank_contacts": contacts,
        "bank_prospects": [
            _make_edge_case_contact(rng, prospect_id) for prospect_id in range(80)
        ]
        + unseen_job_rows,
        "institution_lines": make_archive_rows(
            {
                name: _make_edge_case_lines(rng, "iitt", 40)
                for name in ("a.csv", "b.csv")
            }
        ),
        "execution_lines": make_archive_rows(
            {
                name: _make_edge_case_lines(rng, "iiiiiaaddd", 250)
                for name in ("a.csv", "dir/b c.csv")
            }
            | {"c.csv": ["", " "]}
        ),
        "bank_contact_lines": _make_edge_case_contact_lines(contacts),
    }


_IDS = [None, -1, 0, -2, 2**63 - 1, -(2**63), *range(1, 25)]
_NAMES = [None, "", "Alfa", "alfa", "Alfa ", "é", "é", "Ａ", "\U0001f3e6", 'a,"b";c']
_AMOUNTS = [
    "0",
    "0.01",
    "-0.50",
    "0.49",
    "100",
    "100.50",
    "250",
    "9999999999.49",
    "9999999999.50",
]
_EXTREME_AMOUNTS = [None, "9999999999999999.99", "-9999999999999999.99"]

# Synthetic raw values, valid and deliberately malformed, by field type: i = id, a = amount, d = date, t = text.
_VALID_TEXTS = {
    "i": ["1", "2", "3", "4", "5", "6", "7", "8", "-1"],
    "a": ["100", "100.50", "250.49", "0.1", "0.2", "0.3", "-7.5"],
    "d": ["01/02/2020", "29/02/2020", "31/12/2099"],
    "t": ["Alfa", "Beta", "007"],
}
_EDGE_CASE_TEXTS = {
    "i": [
        "",
        "+3",
        "004",
        " 1",
        "1 ",
        "1.0",
        "x",
        '"2"',
        "١",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "a": [
        *(
            "",
            ".5",
            "12.",
            "+1",
            "1250E-2",
            "1e3",
            "1,250.50",
            "12,50",
            ",",
            " 12 ",
            "R$ 12",
            "NaN",
            "nan",
            "12d",
        ),
        *(
            "Infinity",
            "0.005",
            "-0.005",
            "9999999999.5",
            "9999999999999999.995",
            '"3.5"',
            "1E",
            ".",
            "0x10",
        ),
    ],
    "d": [
        "",
        "31/02/2020",
        "2020-02-01",
        "1/2/2020",
        "01/02/20",
        " 01/02/2020",
        "01/01/0000",
        "10/10/1582",
    ],
    "t": [
        "",
        " Alfa ",
        '"Alfa; Filial"',
        'Alfa "X" Ltda',
        '""',
        "a\\",
        '"a\\"',
        "#1",
        "é",
        "a,b",
        "x" * 3000,
    ],
}


def _make_edge_case_institution(rng: random.Random) -> Row:
    tax_ids = [
        None,
        "",
        "000",
        "n/a",
        "01",
        "0.1",
        "1",
        *(f"{i}-0" for i in range(2, 30)),
    ]
    return {
        "id_instituicao": rng.choice(_IDS[:-3]),
        "id_tipo": rng.choice([None, 1, 2]),
        "nome": rng.choice(_NAMES),
        "cnpj": rng.choice(tax_ids if rng.random() < 0.5 else tax_ids[:2]),
    }


def _make_edge_case_execution(rng: random.Random) -> Row:
    def sample_amount() -> str | None:
        return rng.choice(_EXTREME_AMOUNTS if rng.random() < 0.08 else _AMOUNTS)

    def sample_date() -> date | None:
        return rng.choices(
            [date(2019, 11, 1) + timedelta(rng.randrange(500)), None], [9, 1]
        )[0]

    return make_execution(
        rng.choice([None, 7]) if rng.random() < 0.3 else rng.randrange(200),
        1 if rng.random() < 0.33 else rng.choice(_IDS),
        sample_amount(),
        sample_amount(),
        id_empreendimento=rng.choice(_IDS),
        id_pessoa_fisica=rng.choice(_IDS[:9]),
        id_licitacao=(
            rng.choice(_IDS) if rng.random() < 0.5 else rng.randrange(100, 300)
        ),
        data_assinatura=sample_date(),
        data_inicio=sample_date(),
        data_final=date(2099, 12, 31) if rng.random() < 0.02 else sample_date(),
    )


def _make_edge_case_contact(rng: random.Random, record_id: int) -> Row:
    numbers = [
        0.0,
        -0.0,
        1.5,
        999.0,
        -3.0,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    categories = ["a", "b", "A", "a ", "", "Ａ", "\U0001f3e6", "it's; \\n", None]
    fields = {
        name: rng.choices(numbers, [40] * 5 + [1] * 4)[0] for name in NUMERIC_COLUMNS
    }
    fields |= {
        name: rng.choices(categories, [30] * 2 + [3] * 6 + [1])[0]
        for name in CATEGORICAL_COLUMNS
        if name != "loan"
    }
    return make_contact(
        record_id,
        rng.choices(["no", "yes", "YES", "", None], [70, 20, 3, 3, 4])[0],
        **fields,
    )


def _make_edge_case_lines(rng: random.Random, type_codes: str, count: int) -> list[str]:
    def make_line() -> str:
        fields = [
            rng.choice((_EDGE_CASE_TEXTS if rng.random() < 0.3 else _VALID_TEXTS)[code])
            for code in type_codes
        ]
        num_fields = (
            rng.randrange(len(type_codes) + 3)
            if rng.random() < 0.15
            else len(type_codes)
        )
        return ";".join([*fields, "surplus", ""][:num_fields])

    return [
        *(make_line() for _ in range(count)),
        "",
        "   ",
        ";;;",
        "1;2;3;4;5;6;7" + ";" * 30_000,
    ]


def _make_edge_case_contact_lines(contacts: Sequence[Row]) -> list[Row]:
    lines = [format_contact_line(row) for row in contacts]
    other_fields = format_contact_line(make_contact(0)).partition(";")[2]
    ages = [
        " 35 ",
        '"35"',
        "3,5",
        "35d",
        "1e2",
        "1e999",
        "NaN",
        "-Inf",
        "Infinity",
        "?",
    ]
    files = {
        "plain.csv": [
            HEADER,
            *lines[:150],
            "",
            HEADER,
            "  ",
            "35;a",
            lines[0] + ";surplus",
        ],
        "swapped.csv": [
            HEADER.replace('"housing";"loan"', '"loan";"housing"'),
            *lines[150:250],
        ],
        "dotted.csv": [
            HEADER.replace("_", ".").upper() + ";surplus",
            *(f"{age};{other_fields}" for age in ages),
        ],
        "short.csv": ["age; job"],
        "blank-first.csv": ["", *lines[250:270]],
        "no-header.csv": lines[270:290],
        "no-first-line.csv": lines[290:],
    }
    return [
        row
        for row in make_archive_rows(files)
        if (row["file_name"], row["line_no"]) != ("no-first-line.csv", 1)
    ]
