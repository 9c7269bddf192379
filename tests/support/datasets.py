"""Input table datasets for tests. All rows are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support.builders import make_arrow_table, at
from tillhouse.inputs import INPUT_SCHEMAS

_CURSOR = at("2025-01-02 08:30:00.250000")

# Timestamps on the boundary of a cursor, replay cutoff, pay date or reporting period.
_BOUNDARY_TIMESTAMPS = [
    _CURSOR,
    *map(
        at,
        [
            "2024-12-16",
            "2024-12-30",
            "2024-12-31",
            "2025-01-01",
            "2025-01-06 12:00",
            "2025-01-13",
        ],
    ),
    *map(
        at,
        [
            "2025-01-20",
            "2025-01-20 12:00",
            "2025-01-27",
            "2025-01-29",
            "2025-01-30",
            "2025-02-03",
        ],
    ),
    *map(at, ["2025-02-04", "2025-02-06", "2025-02-07 00:30"]),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    "[1, 2]",
    "17",
    "null",
    '{"sales_id": 1, "region_id": ',
    '{"region_id": 2} x',
]
_INVALID_NUMBERS = ["many", "12", 1.5, True, [1], {"value": 1}, 2**70]
_INVALID_STRINGS = [12, False, ["a"], {"a": 1}]
_INVALID_TIMESTAMPS = [
    "yesterday",
    "2025-01-06",
    "2025-13-01 00:00:00",
    "2025-01-06T10:00:00",
    1736157600,
]
_LABELS = [
    "salary",
    " SALARY ",
    "Freight",
    "freight ",
    "rent AND power",
    "café",
    "",
    "24h repairs",
    "true",
]


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every input table to `folder` as Parquet. Tables with no rows provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write tables with frequent edge cases and skewed keys, where one hot key has a third of the rows."""
    generator = _RandomDataGenerator(seed)
    return write_tables(
        folder,
        sale_messages=generator.topic("sales", 1500, generator.sale),
        expense_messages=generator.topic("expenses", 900, generator.expense),
        employee_messages=generator.topic("employees", 600, generator.change),
        region_messages=generator.topic("regions", 25, generator.region),
        incoming_sales=generator.with_copies([generator.booking() for _ in range(300)]),
        booked_sales=generator.with_copies([generator.booking() for _ in range(200)]),
        sale_change_feed=generator.with_copies(generator.feed(400)),
        staff_profiles=[
            (profile_id, generator.document(generator.profile()))
            for profile_id in range(80)
        ],
        region_pay_rates=[(1, 117), (2, None), (3, 0), (2**40, 50)],
        load_cursors=[
            ("sales", _CURSOR),
            ("expenses", None),
            ("employees", _CURSOR),
            ("Regions", _CURSOR),
        ],
        feed_cursors=[("sales", 4, _CURSOR), ("retired", None, None)],
        id_counters=[
            ("sales", 10**12, _CURSOR),
            ("expenses", None, None),
            ("retired", 5, None),
        ],
    )


class _RandomDataGenerator(Random):
    def often(self, probability: float) -> bool:
        return self.random() < probability

    def key(self, max_key: int) -> int:
        return 1 if self.often(1 / 3) else self.randint(-1, max_key)

    def instant(self) -> datetime:
        if self.often(0.4):
            return self.choice(_BOUNDARY_TIMESTAMPS) - timedelta(
                microseconds=self.choice([0, 0, 0, 1])
            )
        return at("2024-12-16") + timedelta(days=53) * self.random()

    def spoiled(
        self, value: object, invalid_values: Sequence[object] = (None,)
    ) -> object:
        return (
            self.choice([None, self.choice(invalid_values)])
            if self.often(0.08)
            else value
        )

    def numbers(self, **fields: int) -> dict:
        return {
            name: self.spoiled(value, _INVALID_NUMBERS)
            for name, value in fields.items()
        }

    def text(self, *choices: str) -> object:
        return self.spoiled(self.choice(choices), _INVALID_STRINGS)

    def amount(self) -> int:
        return (
            self.choice([0, -50, 201, 10**6])
            if self.often(0.15)
            else self.randint(1, 999)
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 10)

    def document(self, fields: dict) -> str | None:
        included_fields = [field for field in fields.items() if not self.often(0.01)]
        self.shuffle(included_fields)
        payload = json.dumps(
            dict(included_fields),
            ensure_ascii=self.often(0.5),
            indent=self.choice([None, 1]),
        )
        return (
            self.choice(_MALFORMED_PAYLOADS)
            if self.often(0.03)
            else payload + self.choice(["", " \n"])
        )

    def topic(
        self, name: str, count: int, make_payload: Callable[[], dict]
    ) -> list[tuple]:
        messages = []
        for _ in range(count):
            event_time = self.instant()
            ingestion_time = event_time + timedelta(
                minutes=self.choice([0, 0, 0, -3, 45, 9000])
            )
            timestamps = {"event_time": event_time, "ingestion_time": ingestion_time}
            time_fields = {
                field: self.spoiled(str(ts), _INVALID_TIMESTAMPS)
                for field, ts in timestamps.items()
            }
            messages.append(
                (self.document(make_payload() | time_fields), ingestion_time)
            )
        messages = self.with_copies(messages)
        positions = self.sample(range(len(messages) + 9), len(messages))
        return [
            (
                None,
                payload,
                name,
                position % 3,
                position // 3,
                ts + timedelta(minutes=self.choice([0, 0, 5, 20])),
            )
            for position, (payload, ts) in zip(positions, messages, strict=True)
        ]

    def sale(self) -> dict:
        ids = {
            "sales_id": self.key(2500),
            "employee_id": self.key(70),
            "region_id": self.key(6),
        }
        return self.numbers(
            **ids,
            product_id=self.key(20),
            quantity=self.randint(-1, 9),
            sales_amount=self.amount(),
        )

    def expense(self) -> dict:
        ids = {
            "expense_id": self.key(1500),
            "employee_id": self.key(70),
            "region_id": self.key(6),
        }
        return self.numbers(**ids, expense_amount=self.amount()) | {
            "expense_type": self.text(*_LABELS)
        }

    def change(self) -> dict:
        before = self.image()
        return self.numbers(employee_id=self.key(60)) | {
            "operation": self.text(*"IIUUUUDDuT"),
            "before": before,
            "after": before if self.often(0.2) else self.image(),
        }

    def image(self) -> object:
        image = self.numbers(
            region_id=self.key(4), salary=self.choice([-1001, 0, 50_001, 73_999])
        ) | {
            "employee_name": self.text("ÉLO de-VRIES", " ana  o'neil", "Ñu"),
            "role": self.text("floor seller", "CLERK"),
            "department": self.text("Sales", " sales ", "STORES"),
            "joining_date": self.spoiled(
                self.choice(["2020-02-29", "2021-05-01"]),
                ["2021-02-30", "2021", 20210501],
            ),
        }
        return self.spoiled(image, ["none", 3, []])

    def region(self) -> dict:
        return self.numbers(region_id=self.randint(0, 5)) | {
            "region_name": self.text("Northby", "Eastwick", " Süd")
        }

    def profile(self) -> dict:
        hobbies = [
            self.text("chess", " chess", "3D printing", "crème")
            for _ in range(self.randint(0, 4))
        ]
        return {
            "name": self.text("Ana", "Élo"),
            "hobbies": self.spoiled(hobbies, ["chess", 3, {"a": "b"}]),
        }

    def booking(self) -> tuple:
        sale_date = self.choice(_BOUNDARY_TIMESTAMPS[:4]).date()
        fields = [
            self.key(60),
            self.randint(1, 2),
            self.choice([-5, 0, 70, 90]),
            sale_date,
        ]
        return (*map(self.spoiled, fields), self.choice(_BOUNDARY_TIMESTAMPS))

    def feed(self, count: int) -> list[tuple]:
        images = [self.booking() for _ in range(count // 5)]
        change_types = [
            "insert",
            "insert",
            "update_preimage",
            "update_postimage",
            "delete",
            "INSERT",
        ]
        return [
            (
                *self.choice(images),
                self.choice(change_types),
                self.randint(1, 9),
                self.instant(),
            )
            for _ in range(count)
        ]
