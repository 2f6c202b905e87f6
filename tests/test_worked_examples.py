"""Tests for the breakdowns, reconciliations and threshold reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallygrove.catalog import named_queries
from tests.datasets import make_contact, make_execution, write_data
from tests.support import assert_rows

JAN, FEB, MAR, APR = (date(2020, month, 1) for month in (1, 2, 3, 4))
NEXT_YEAR = date(2021, 1, 1)


def make_example_execution(
    execution_id,
    institution_id,
    contract_amount,
    total_amount,
    project=None,
    tender=None,
    person=None,
    signed=None,
    runs=(None,) * 2,
):
    extra_fields = {
        "id_empreendimento": project,
        "id_licitacao": tender,
        "id_pessoa_fisica": person,
        "data_assinatura": signed,
    }
    return make_execution(
        execution_id,
        institution_id,
        contract_amount,
        total_amount,
        **extra_fields,
        data_inicio=runs[0],
        data_final=runs[1]
    )


def make_institution(institution_id, type_id, name, tax_id):
    return {
        "id_instituicao": institution_id,
        "id_tipo": type_id,
        "nome": name,
        "cnpj": tax_id,
    }


# IDs 1 and 2 share a name, 1 has a duplicate row, 3 has two spellings, and 9 is unregistered.
INSTITUTIONS = [
    make_institution(1, 10, "Alfa", None),
    make_institution(1, 10, "Alfa", None),
    make_institution(2, None, "Alfa", None),
    make_institution(3, 20, "Gama", "3"),
    make_institution(3, 10, "GAMA", "3"),
    make_institution(-1, 10, "none", None),
    make_institution(None, 10, "unknown", None),
]
# Net overruns by institution: 30 for ID 1, -70 for ID 2, 0.40 for ID 3 and 5 for ID 9.
EXECUTIONS = [
    make_example_execution(
        1, 1, 100, 130, project=7, tender=70, signed=FEB, runs=(date(2020, 1, 31), FEB)
    ),
    make_example_execution(
        2, 2, 100, 130, project=7, tender=70, person=5, signed=JAN, runs=(FEB, FEB)
    ),
    make_example_execution(
        2, 2, 100, 0, project=8, tender=80, signed=MAR, runs=(APR, APR)
    ),
    make_example_execution(
        3, 3, "10.00", "10.40", project=-1, tender=-1, runs=(MAR, JAN)
    ),
    make_example_execution(4, 9, 0, 5, tender=90, signed=NEXT_YEAR),
    make_example_execution(5, -1, 50, 60, project=7, tender=70, person=5),
    make_example_execution(5, -1, 50, 60, project=7, tender=70, person=5),
    make_example_execution(None, None, 20, 19, project=6, person=6),
    make_example_execution(None, 1, None, 500, project=7, tender=70, signed=JAN),
    make_example_execution(6, 9, 8, None, signed=JAN),
]
# The segments score 0, 0.4 and 1. Thresholds are exclusive, so a score equal to one is predicted negative.
CONTACTS = [
    *(make_contact(i, "no", poutcome="untried") for i in range(4)),
    *(
        make_contact(10 + i, outcome, poutcome="declined")
        for i, outcome in enumerate(["no"] * 3 + ["yes"] * 2)
    ),
    make_contact(20, "yes", poutcome="accepted"),
    make_contact(21, "YES", poutcome="accepted"),
    make_contact(22, "no", poutcome="accepted", age=None),
]
FORTY_CENTS = Decimal("0.40")
HIGH, LOW = (90, 80, 60, 40), (20, 10)
HIGH_F1 = (7 * 14 / 16 + 3 * 2 / 4) / 10
LOW_F1 = (7 * 8 / 11 + 3 * 6 / 9) / 10

EXPECTED = {
    "overrun_by_project": [(7, 4, 2, 80, 1, 30)],
    "overrun_by_tender": [
        (70, JAN, 300, 80, 80 / 300, [1, 2]),
        (90, NEXT_YEAR, 0, 5, None, [9]),
    ],
    "overrun_by_person": [(5, 2, 100, 20)],
    "overrun_type_year_totals": [
        ("type_year", 10, 2020, 1, 100, 30, 30),
        ("type_year", 10, None, 1, 10, FORTY_CENTS, FORTY_CENTS),
        ("type_year", None, 2020, 2, 200, -70, 30),
        ("type", 10, None, 2, 110, 30 + FORTY_CENTS, 30 + FORTY_CENTS),
        ("type", None, None, 2, 200, -70, 30),
        ("year", None, 2020, 3, 300, -40, 60),
        ("year", None, None, 1, 10, FORTY_CENTS, FORTY_CENTS),
        ("all", None, None, 4, 310, FORTY_CENTS - 40, 60 + FORTY_CENTS),
    ],
    "overrun_monthly_balance": [
        (1, FEB, 30, 30, True),
        (2, JAN, 30, 30, True),
        (2, MAR, -100, -70, False),
        (9, NEXT_YEAR, 5, 5, True),
    ],
    "overrun_in_force_by_month": [
        (JAN, 1, 1, 100, 30),
        (FEB, 2, 2, 200, 60),
        (APR, 1, 0, 100, -100),
    ],
    "execution_coverage": [
        ("null_institution", 1, 20, 19),
        ("no_institution", 2, 100, 120),
        ("unregistered", 2, 8, 5),
        ("missing_amount", 1, 0, 500),
        ("reported", 2, 110, 140 + FORTY_CENTS),
        ("within_contract", 2, 200, 130),
    ],
    "overrun_unregistered": [(9, 2, JAN, NEXT_YEAR, 5)],
    "overrun_rounding_loss": [(3, FORTY_CENTS, 0, 0, True)],
    "overrun_hidden_by_netting": [
        ("Alfa", None, 1, 2, 30, -10, True),
        ("Alfa", None, 2, 2, -70, -10, False),
    ],
    "registry_repeat_inflation": [
        (1, 2, 1, 30, 30),
        (3, 2, 2, FORTY_CENTS, FORTY_CENTS),
    ],
    "repeated_execution_ids": [(2, 2, 2, 0, 130), (5, 2, 1, 60, 60)],
    "threshold_confusion_counts": [
        *(
            (percent, *cell)
            for percent in HIGH
            for cell in [(0, 0, 7), (0, 1, 0), (1, 0, 2), (1, 1, 1)]
        ),
        *(
            (percent, *cell)
            for percent in LOW
            for cell in [(0, 0, 4), (0, 1, 3), (1, 0, 0), (1, 1, 3)]
        ),
    ],
    "threshold_class_metrics": [
        *(
            (percent, 0, 7, 7 / 9, 1.0, 14 / 16, HIGH_F1, percent == 90)
            for percent in HIGH
        ),
        *(
            (percent, 1, 3, 1.0, 1 / 3, 2 / 4, HIGH_F1, percent == 90)
            for percent in HIGH
        ),
        *((percent, 0, 7, 1.0, 4 / 7, 8 / 11, LOW_F1, False) for percent in LOW),
        *((percent, 1, 3, 1 / 2, 1.0, 6 / 9, LOW_F1, False) for percent in LOW),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = {
        "institutions": INSTITUTIONS,
        "executions": EXECUTIONS,
        "bank_contacts": CONTACTS,
    }
    return write_data(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, example, name):
    assert_rows(named_queries()[name].run(spark, example), EXPECTED[name])
