"""Small input tables covering edge cases. All cards, banks and notes are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendlens.sources import schemas

# Intentionally malformed: too short, trailing whitespace, and non-ASCII digits.
MALFORMED_MCCS = ("742", "7311 ", "7311\n", "٧٣١١")
SCHEMAS = {
    "consumer_transactions": schemas.PAYMENTS,
    "business_transactions": schemas.PAYMENTS,
    "merchants": schemas.MERCHANTS,
    "challenger_predictions": schemas.PREDICTIONS,
    "legacy_scores": schemas.SCORES,
    "outreach_outcomes": schemas.OUTCOMES,
}


def make_payment(
    card_number=1, when="2024-01-05 12:00:00", amount=100, **overrides
) -> dict:
    """Return a payment record with default values and the given column overrides."""
    timestamp = datetime.fromisoformat(when) if isinstance(when, str) else when
    return {
        "card_number": card_number,
        "merchant_id": 1,
        "transaction_timestamp": timestamp,
        "transaction_date": timestamp.date(),
        "transaction_amount_kzt": amount,
        "channel": "POS",
        "country": "Kazakhstan",
        "mcc": "5411",
        "tokenized": False,
        "is_recurring": False,
        "card_tier": "Standard",
        "bank_name": "North Bank",
        "received_at": timestamp + timedelta(minutes=5),
    } | overrides


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples or dicts to a single Parquet file using the schema of ``table_name``."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all six input tables, leaving any unspecified table empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    """Return the rows of all six input tables, keyed by table name."""
    rng = random.Random(7)
    consumer_payments = (
        _make_random_payments(rng, range(1, 41), 900) + _make_edge_case_payments()
    )
    business_payments = _make_random_payments(rng, range(38, 56), 300)
    return {
        "consumer_transactions": consumer_payments,
        "business_transactions": business_payments,
        "merchants": _make_merchants(rng),
        "challenger_predictions": _make_predictions(rng),
        "legacy_scores": _make_scores(rng),
        "outreach_outcomes": _make_outcomes(rng, consumer_payments),
    }


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the tables from `make_edge_case_tables` to a directory."""
    return write_tables(data_dir, **make_edge_case_tables())


def _make_random_payments(rng, cards, count):
    """Generate payments with a third on the first card, none in January, and nulls in all but ``received_at``."""
    rows = []
    for _ in range(count):
        period_start = rng.choice(
            [datetime(2023, 11, 1), datetime(2023, 12, 4), datetime(2024, 2, 2)]
        )
        timestamp = period_start + timedelta(seconds=rng.randrange(27 * 86400))
        row = make_payment(
            cards[0] if rng.random() < 1 / 3 else rng.choice(cards),
            timestamp,
            rng.choice(
                [
                    0,
                    -500,
                    1000,
                    1000,
                    3 * 2**31,
                    *(rng.randrange(1, 90_000) for _ in range(20)),
                ]
            ),
            merchant_id=rng.randrange(1, 16),
            transaction_date=timestamp.date() + timedelta(days=rng.random() < 0.1),
            channel=rng.choice(
                ["online", "online", "POS", "POS", "ATM", "pos", " online", ""]
            ),
            country=rng.choice(
                ["Kazakhstan", "Kazakhstan", "kazakhstan", "KZ", "Ireland"]
            ),
            mcc=rng.choice(
                [
                    "5411",
                    "5812",
                    "7311",
                    "7372",
                    "5968",
                    "4816",
                    "7392",
                    "0742",
                    *MALFORMED_MCCS,
                ]
            ),
            tokenized=rng.random() < 0.4,
            is_recurring=rng.random() < 0.2,
            card_tier=rng.choice(["Standard", "Business"]),
            bank_name=rng.choice(
                ["North Bank", "north bank", 'Банк "Юг", АО', "𝔹ank", "Ｂank", ""]
            ),
            received_at=timestamp + timedelta(days=rng.choice([0, 0, 0, 0, 1, 30])),
        )
        rows.append(
            row
            | {
                name: None
                for name in row
                if name != "received_at" and rng.random() <= 0.06
            }
        )
    redelivered = [
        row | {"received_at": datetime(2024, 3, 31, 23, 59, 59)}
        for row in rng.sample(rows, 20)
    ]
    return rows + rng.sample(rows, 20) + [rows[0]] * 30 + redelivered


def _make_edge_case_payments():
    mostly_null_payment = dict.fromkeys(schemas.PAYMENTS.names) | {
        "card_number": 60,
        "received_at": datetime(2023, 12, 1),
    }
    mean_of_minus_one = [make_payment(61, amount=-3), make_payment(61, amount=1)]
    dst_gap_payment = make_payment(62, "2024-03-10 02:30:00")
    charge_schedules = [
        (63, (0, 25, 25, 60, 96), True),
        (64, (0, 24, 54, 84, 114), None),
        (65, (0, 30), False),
    ]
    subscriptions = [
        make_payment(
            card,
            datetime(2023, 11, 1, 9) + timedelta(days=day),
            mcc="7372",
            is_recurring=is_recurring,
        )
        for card, days, is_recurring in charge_schedules
        for day in days
    ]
    return [mostly_null_payment, *mean_of_minus_one, dst_gap_payment, *subscriptions]


def _make_merchants(rng):
    merchants = [
        (
            merchant_id,
            rng.choice(["Kazakhstan", "Ireland", "KZ", None]),
            merchant_id % 2 == 0,
        )
        for merchant_id in range(1, 13)
    ]
    duplicate = merchants[1]
    conflicting = (3, "Turkey", None)
    unreferenced = (99, "Kazakhstan", True)
    return [
        *merchants,
        duplicate,
        conflicting,
        unreferenced,
        (None, "Ireland", True),
        (None, None, None),
    ]


def _make_predictions(rng):
    cards = [(card, int(card >= 38)) for card in range(1, 56)] + [
        (38, 0),
        (70, 0),
        (71, None),
        (72, 2),
    ]
    base_rows = [
        (card, "fine", label, min(1.0, rng.random() * 0.8 + 0.3 * (label == 1)))
        for card, label in cards
    ]
    rows = [
        *base_rows,
        *(
            (card, "Fine, halved", label, score / 2)
            for card, _, label, score in base_rows
        ),
        *(
            (card, "coarse", label, round(score, 1))
            for card, _, label, score in base_rows[5:]
        ),
        *((card, "constant", label, 0.5) for card, label in cards),
        *((card, "only consumers", 0, rng.random()) for card in range(100, 104)),
        (40, "only businesses", 1, 0.8999999999999999),
        *(
            (card, "broken", 1, score)
            for card, score in enumerate([None, float("nan"), -1.0, 1.5])
        ),
    ]
    return rows + rng.sample(rows, 15)


def _make_scores(rng):
    coverage_by_date = {
        date(2023, 11, 30): 0.9,
        date(2023, 12, 31): 0.8,
        date(2024, 1, 31): 0.9,
        date(2024, 2, 29): 1.0,
    }
    rows = [
        (
            card,
            run_date,
            rng.choice([0.0, 0.25, 0.25, 0.9, rng.random(), rng.random() ** 6])
            / (1 + (card > 65)),
        )
        for run_date, coverage in coverage_by_date.items()
        for card in range(1, 401)
        if rng.random() < coverage
    ]
    single_card_run = (5, date(2024, 1, 15), 0.3)
    invalid_scores = [
        (card, date(2024, 3, 31), score)
        for card, score in enumerate([None, float("nan"), -1.0])
    ]
    rows += [single_card_run, *invalid_scores, *rng.sample(rows, 30)]
    rng.shuffle(rows)
    return rows


def _make_outcomes(rng, payments):
    """Generate outreach outcomes with a third on one card and half timestamped exactly at a payment's receipt."""
    rows = []
    for contact_id in range(120):
        payment = rng.choice(payments)
        timestamp = payment["received_at"] + timedelta(days=rng.choice([0, 0, -40, 9]))
        route = rng.choice(["banker_call", "app_offer", "App_offer", None])
        rows.append(
            (
                contact_id,
                payment["card_number"],
                timestamp,
                route,
                rng.choice([True, False, False, False, None]),
            )
        )
    run_date_contact = (200, 5, datetime(2024, 1, 15, 23), "app_offer", True)
    same_timestamp_contact = (201, *rows[0][1:])
    return [*rows, run_date_contact, same_timestamp_contact, *rng.sample(rows, 10)]
